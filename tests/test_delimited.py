"""The custom delimited format: rows to lines and lines to typed rows."""

import datetime as dt

from haulage.functions.delimited import parse_delimited, to_delimited
from haulage.operators import roundtrip


def test_to_delimited_renders_values_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, True, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 3, 4, 5, 120000), "", None, "a|b")],
        "n bigint, b boolean, d date, t timestamp_ntz, e string, z string, p string")
    [row] = to_delimited(df).collect()
    assert row.line == "1|true|2026-01-02|2026-01-02 03:04:05.12||\\N|a|b"


def test_parse_delimited_types_missing_and_bad_fields(spark):
    lines = spark.createDataFrame(
        [("a|1.5|7|TRUE|rest|with|pipes",), ("b|x|7.5|maybe",), ("\\N",), ("c||\\N|false",)],
        "value string")
    schema = "id string, price double, pages bigint, ok boolean, tail string"
    got = [tuple(r) for r in parse_delimited(lines, "value", schema).collect()]
    assert got == [("a", 1.5, 7, True, "rest|with|pipes"),
                   ("b", None, None, None, None),
                   (None, None, None, None, None),
                   ("c", None, None, False, None)]


def test_custom_round_trip(spark, workdir):
    df = spark.createDataFrame([(1, None, "x y"), (2, "q", "")], "a bigint, b string, c string")
    back = roundtrip.custom_round_trip(df, workdir + "/c")
    assert back.columns == ["Value"]
    assert sorted(r.Value for r in back.collect()) == ["1|\\N|x y", "2|q|"]


def test_custom_copy_with_a_schema(spark, workdir):
    from haulage.operators.transfer import copy_dataset
    from tests.fixtures import write_lines
    write_lines(f"{workdir}/src/ledger", ["a|1.5|\\N", "b|x|7"])
    back = copy_dataset(spark, "custom", f"{workdir}/src", f"{workdir}/out",
                        schema="id string, price double, pages bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1.5, None), ("b", None, 7)]
