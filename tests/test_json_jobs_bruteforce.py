"""The JSON line jobs against a brute-force reading in plain Python of the same tables."""

from collections import Counter, defaultdict

import duckdb
import pytest

from haulage.plans import lines
from tests import jsonref
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def _rows(sql, scale):
    con = duckdb.connect()
    d = tables_dir(scale)
    for t in ("objects", "file_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con.execute(sql).fetchall()


CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
             ORDER BY modified_at DESC, object_id DESC) rn FROM objects) WHERE rn = 1)"""


def _distinct_lines(object_filter, scale):
    return _rows(f"""SELECT DISTINCT l.object_id, l.line_no, l.line FROM file_lines l
                     WHERE l.object_id IN (SELECT object_id FROM {object_filter})""", scale)


@pytest.fixture(scope="module", params=SCALES)
def tables(spark, request):
    return (request.param,
            spark.read.parquet(f"{tables_dir(request.param)}/file_lines.parquet"),
            spark.read.parquet(f"{tables_dir(request.param)}/objects.parquet"))


def test_corrupt_line_report(tables):
    rows = _distinct_lines("""objects WHERE (ends_with(object_key, '.json') OR
        ends_with(object_key, '.JSON') OR ends_with(object_key, '.jsonl') OR
        ends_with(object_key, '.json.gz')) AND split_part(object_key, '/', 2) IN ('catalog', 'swatches')""", tables[0])
    want = defaultdict(lambda: [0, 0, 0, None])
    for oid, no, line in rows:
        w = want[oid]
        if jsonref.is_blank(line):
            w[0] += 1
        elif jsonref.parse_object(line) is not None:
            w[1] += 1
        else:
            w[2] += 1
            w[3] = no if w[3] is None else min(w[3], no)
    got = {r.object_id: [r.blank, r.good, r.bad, r.first_bad_line]
           for r in lines.json_line_health(*tables[1:]).collect()}
    assert got == dict(want)


def test_json_schema_report(tables):
    rows = _distinct_lines(f"""{CURRENT} WHERE ends_with(object_key, '.json')
                               AND split_part(object_key, '/', 2) = 'catalog'""", tables[0])
    files, count, kinds = defaultdict(set), Counter(), defaultdict(set)
    for oid, no, line in rows:
        obj = jsonref.parse_object(line)
        for k, v in (obj or {}).items():
            files[k].add(oid)
            count[k] += 1
            kinds[k].add(jsonref.kind(v))
    want = {k: (len(files[k]), count[k], ",".join(sorted(kinds[k]))) for k in files}
    got = {r.key_name: (r.files, r.lines, r.kinds) for r in lines.json_key_report(*tables[1:]).collect()}
    assert got == want


def test_records_repeated_under_new_ids(tables):
    rows = _distinct_lines("""objects WHERE ends_with(object_key, '.json')
                              AND split_part(object_key, '/', 2) = 'catalog'""", tables[0])
    groups = defaultdict(lambda: {"ids": set(), "lines": 0, "author": None, "name": None})
    for _, _, line in rows:
        obj = jsonref.parse_object(line)
        if obj is None:
            continue
        rest = {k: v for k, v in obj.items() if k != "id" and v is not None}
        g = groups[jsonref.canonical(rest)]
        g["lines"] += 1
        if obj.get("id") is not None:
            g["ids"].add(str(obj["id"]))
        g["author"], g["name"] = obj.get("author"), obj.get("name")
    want = sorted((g["author"], g["name"], tuple(sorted(g["ids"])), g["lines"])
                  for g in groups.values() if len(g["ids"]) >= 2)
    got = sorted((r.author, r.name, tuple(r.ids), r.lines)
                 for r in lines.records_repeated_under_new_ids(*tables[1:]).collect())
    assert got == want


def test_flat_swatches(tables):
    rows = _distinct_lines(f"""{CURRENT} WHERE (ends_with(object_key, '.json') OR
        ends_with(object_key, '.json.gz')) AND split_part(object_key, '/', 2) = 'swatches'""",
                           tables[0])

    def text(v):
        return v if isinstance(v, str) or v is None else None

    want = {}
    for oid, no, line in rows:
        obj = jsonref.parse_object(line)
        if obj is None:
            continue
        code = obj.get("code") if isinstance(obj.get("code"), dict) else {}
        rgba = code.get("rgba")
        rgba = [int(x) for x in rgba] if isinstance(rgba, list) and all(
            isinstance(x, type(rgba[0])) and not isinstance(x, (bool, str)) for x in rgba) else []
        other = obj.get("other") if isinstance(obj.get("other"), dict) else {}
        want[(oid, no)] = (text(obj.get("color")), text(obj.get("category")), text(obj.get("type")),
                           text(code.get("hex")), *(rgba + [None] * 4)[:4],
                           text(other.get("type")))
    got = {(r.object_id, r.line_no): (r.color, r.category, r.type, r.hex, r.r, r.g, r.b, r.a,
                                      r.other_type)
           for r in lines.flat_swatches(*tables[1:]).collect()}
    assert got == want
