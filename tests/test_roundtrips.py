"""Every sink read back by its scan returns the rows unchanged, odd values included."""

import pytest
from pyspark.sql import functions as F

from haulage.operators import roundtrip, sinks
from haulage.sources import files
from tests.compare import norm_rows
from tests.fixtures import TYPED_SCHEMA, typed_rows


@pytest.fixture()
def typed(spark):
    return spark.createDataFrame(typed_rows(), TYPED_SCHEMA)


@pytest.mark.parametrize("trip", [roundtrip.parquet_round_trip, roundtrip.orc_round_trip,
                                  roundtrip.avro_round_trip])
def test_columnar_round_trip_keeps_every_type(spark, typed, workdir, trip):
    back = trip(typed, workdir + "/out")
    assert back.schema.simpleString() == typed.schema.simpleString()
    assert norm_rows(back.collect()) == norm_rows(typed.collect())


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark, typed, workdir):
    flat = typed.select("k", "i", "d", "dec", "day", "ts", "s",
                        F.lit("").alias("empty"), F.lit(None).cast("string").alias("nothing"))
    back = roundtrip.csv_round_trip(flat, workdir + "/csv")
    assert norm_rows(back.collect()) == norm_rows(flat.collect())


def test_csv_writes_no_header_and_keeps_blanks(spark, workdir):
    df = spark.createDataFrame([("  a  ", "b")], "x string, y string")
    sinks.write_csv(df, workdir + "/c")
    text = files.read_text(spark, workdir + "/c").collect()
    assert [r.value for r in text] == ["  a  ,b"]


def test_json_round_trip(spark, typed, workdir):
    no_binary = typed.drop("bin")
    back = roundtrip.json_round_trip(no_binary, workdir + "/json")
    assert norm_rows(back.collect()) == norm_rows(no_binary.collect())


def test_text_round_trip_and_refusal(spark, workdir):
    lines = spark.createDataFrame([("",), ("  ",), ("\ttab",), ("ünï",), ("x" * 20000,)], "v string")
    back = roundtrip.text_round_trip(lines, workdir + "/t")
    assert sorted(r.value for r in back.collect()) == sorted(r.v for r in lines.collect())
    with pytest.raises(TypeError):
        sinks.write_text(spark.createDataFrame([(1, "a")], "n int, s string"), workdir + "/bad")
    with pytest.raises(TypeError):
        sinks.write_text(spark.createDataFrame([(1,)], "n int"), workdir + "/bad2")


def test_partitioned_by_day(spark, workdir):
    import datetime as dt
    runs = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 23, 59, 59, 999999), "a\nb"),
         (2, dt.datetime(2026, 1, 2, 0, 0), None)], "run_id bigint, started_at timestamp_ntz, m string")
    back = roundtrip.partitioned_by_day(runs, workdir + "/p")
    assert dict(back.dtypes)["day"] == "date"
    got = {r.run_id: (str(r.day), r.m) for r in back.collect()}
    assert got == {1: ("2026-01-01", "a\nb"), 2: ("2026-01-02", None)}
