"""Outlines of JSON text against a plain parser, and the layout check of stored files."""

import json
import random

from haulage.functions.json_outline import joined_outline, objects_in_first_value, outline_of_text
from haulage.plans.json_layout import json_multiline_check, json_record_counts
from tests.compare import duckdb_rows
from tests.conftest import tables_dir


def first_value_objects(text: str) -> int:
    """The same count by Python's own parser."""
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return 0
    if isinstance(value, dict):
        return 1
    return sum(isinstance(v, dict) for v in value) if isinstance(value, list) else 0


def _in_pieces(pieces, rng):
    """The outline of a text whose pieces are joined in neighbouring groups of any size."""
    outlines = [outline_of_text(p) for p in pieces]
    while len(outlines) > 1:
        cut = rng.randint(0, len(outlines) - 2)
        end = rng.randint(cut + 2, len(outlines))
        outlines[cut:end] = [joined_outline(" ".join(outlines[cut:end]))]
    return outlines[0]


def test_outlines_in_any_grouping_agree_with_a_parser():
    rng = random.Random(5)
    tokens = ["{", "}", "[", "]", ",", ":", '"a"', "1", "{}", '{"k":[1,{}]}', '"x":2', "null", "\n"]

    def value(depth):
        kind = rng.random()
        if depth == 0 or kind < 0.3:
            return rng.choice([["1"], ['"s"'], ["null"], ["{", "}"], ["[", "]"]])
        parts = [value(depth - 1) for _ in range(rng.randint(1, 4))]
        out = ["{" if kind < 0.6 else "["]
        for i, part in enumerate(parts):
            out += ([","] if i else []) + (['"k"', ":"] if kind < 0.6 else []) + part
        return out + ["}" if kind < 0.6 else "]"]

    found = 0
    for _ in range(20000):
        pieces = value(4) + (value(2) if rng.random() < 0.3 else [])
        for _ in range(rng.choice([0, 0, 1, 2])):  # made-up damage
            at = rng.randrange(len(pieces) + 1)
            pieces[at:at + rng.randint(0, 1)] = [rng.choice(tokens)]
        want = first_value_objects(" ".join(pieces))
        found += want > 0
        assert objects_in_first_value(_in_pieces(pieces, rng)) == want, pieces
    assert found > 5000


def test_strings_and_words_as_the_json_reader_takes_them(spark):
    texts = ['{"a": "}\\""}', "{'a': 'it\\'s'}", '{"a": 01}', '{"a": 1.}', '{"a": -0.5e+3}', '{"a": NaN}', '{"a": tru}',
             '{"a": "\\x"}', '{"a": "\t"}', '{"a": "\\u00e9"}', '{"a": 1,}', '{"a" 1}', "{a: 1}", '{"a": "b}', "{}",
             '{"a": -Infinity}', '{"a": +1}', '{"a": "b" "c"}', '{"a": [1, 2}]', '{"a": 1}}', '{"a": 1} {']
    from haulage.functions.json_lines import is_json_object
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t")).collect()
    assert {t: outline_of_text(t) == "o" for t in texts} == dict(map(tuple, rows))


def test_outlines_stay_short():
    assert outline_of_text("[" + ",".join(['{"a":[1,2]}'] * 5000)) == "[ e4999 , o"
    assert outline_of_text("1" + ',"k":{"a":1}' * 5000) == "v , m , s : o"
    assert len(outline_of_text("[" * 5000)) < 2100


def test_file_over_many_blocks_and_repeated_lines(spark):
    lines = ["["] + ['{"a": 1},'] * 2500 + ["7,", '{"b":', "{}}", "]", "left over }"]
    rows = [(1, i + 1, line, "\n") for i, line in enumerate(lines)]
    rows += rows[:50] + [(2, 1, " ", "\n"), (3, 1, '{"a": 1}', "\n"), (3, 2, '{"a": 2}', ""), (4, 9, "{}", "")]
    listed = [(1, "b", "x/doc.JSON.bak"), (2, "b", "blank.json"), (3, "b", "lines.json"), (4, "b", "_x/d.json")]
    got = json_record_counts(
        spark.createDataFrame(rows, "object_id long, line_no long, line string, eol string"),
        spark.createDataFrame(listed, "object_id long, bucket_name string, object_key string")
        .selectExpr("*", "timestamp_ntz'2026-01-01' modified_at"))
    assert sorted(map(tuple, got.collect())) == [(1, 2501, 0, True), (3, 1, 2, False)]


def test_stored_files_against_a_parser(spark):
    """Whole files read by Python's parser; single-quoted lines, which it refuses, are left to the test above."""
    folder = tables_dir("sf0.01")
    _, files = duckdb_rows("""
        SELECT object_id, string_agg(line || eol, '' ORDER BY line_no), list(line)
        FROM (SELECT DISTINCT * FROM file_lines) GROUP BY object_id""", folder)
    content = {i: (text, lines) for i, text, lines in files}
    got = json_multiline_check(spark, folder).collect()
    assert len(got) > 50 and {r.multiline for r in got} == {True, False, None}
    for r in got:
        text, lines = content[r.object_id]
        if "{'" not in text:
            assert r.rows_on == first_value_objects(text), r
            whole = 0
            for line in lines:
                try:
                    whole += isinstance(json.loads(line), dict)
                except ValueError:
                    pass
            assert r.rows_off == whole, r
