"""JSON line checks, kinds and key-order-free comparison."""

from pyspark.sql import functions as F

from haulage.functions.json_lines import canonical_json, is_blank, is_json_object, json_object_map, variant_kind

SAMPLES = [
    ('{"a": 1, "b": "x"}', True),
    ("{'a': 1, 'b': 'single quotes'}", True),
    ('{"a": 1,}', False),              # trailing comma
    ('{"a": "cut', False),             # cut off
    ("[1, 2]", False),                 # not an object
    ("5", False),
    ('"text"', False),
    ('\t{"lead": "tab"}  ', True),
    ('{"u": "\\u00e9"}', True),
]


def test_is_json_object(spark):
    df = spark.createDataFrame(SAMPLES, "line string, expected boolean")
    for row in df.select("expected", is_json_object("line").alias("got")).collect():
        assert row.got == row.expected


def test_blank(spark):
    df = spark.createDataFrame([("",), ("  \t",), (" x ",)], "line string")
    assert [r[0] for r in df.select(is_blank("line")).collect()] == [True, True, False]


def test_kinds_and_canonical_form(spark):
    df = spark.createDataFrame(
        [('{"n": 1.5, "s": "1.5", "b": true, "z": null, "o": {"y": 1, "x": 2}, "a": [1]}',),
         ('{"a": [1], "o": {"x": 2, "y": 1}, "z": null, "b": true, "s": "1.5", "n": 1.5}',)],
        "line string")
    m = json_object_map("line")
    kinds = (df.limit(1).select(F.explode(m).alias("k", "v"))
             .select("k", variant_kind(F.col("v")).alias("kind")).collect())
    assert {r.k: r.kind for r in kinds} == {"n": "number", "s": "string", "b": "boolean",
                                            "z": "null", "o": "object", "a": "array"}
    forms = [r[0] for r in df.select(canonical_json(m)).collect()]
    assert forms[0] == forms[1]


def test_repeated_keys(spark):
    df = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": {"b": 1, "b": 2}}',)], "line string")
    assert [r[0] for r in df.select(is_json_object("line")).collect()] == [True, True]
