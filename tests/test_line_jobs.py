"""Line jobs: what they shuffle, strict JSON lines and samples that do not follow file splits."""

import datetime as dt
import re

import pytest

from haulage.functions.json_lines import is_json_object
from haulage.operators.roundtrip import csv_round_trip
from haulage.plans import format_inference, lines
from haulage.tables import load_table
from tests.conftest import tables_dir


@pytest.mark.parametrize("job", [lines.count_rows_per_object, lines.dataset_fingerprint,
                                 lines.corrupt_line_report])
def test_no_exchange_carries_the_text(spark, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, tables_dir())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows = plan.splitlines()
    below = [rows[i + 1] for i, row in enumerate(rows) if "Exchange hash" in row]
    assert below and not [row for row in below if re.search(r"\bline#", row.split("functions=")[0])]


# Made-up lines: whole objects, and objects with something before, behind or around them.
@pytest.mark.parametrize("line,good", [
    ('{"a":1}', True), (' {"a":{"b":[1,2]}} ', True), ("{}", True), ("{'a':1}", True),
    ('{"a":1} junk', False), ('{"a":1},', False), ('{"a":1}{"b":2}', False), ('[{"a":1}]', False),
    ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1', False), ("", False), ("null", False),
    ('{"a":1},{"b":2}', False), ('"text"', False), (None, False)])
def test_a_json_line_is_one_object_and_nothing_else(spark, line, good):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(is_json_object("line").alias("good")).first().good is good


def test_sample_does_not_depend_on_file_splits(spark):
    def drawn():
        return sorted(tuple(r) for r in lines.sample_lines(spark, tables_dir("sf0.1")).collect())

    first = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        assert drawn() == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total = load_table(spark, tables_dir("sf0.1"), "file_lines").count()
    assert 0.007 * total < len(first) < 0.013 * total


def test_csv_keeps_line_breaks_inside_values(spark, workdir):
    rows = [(1, "a\r\nb"), (2, "a\rb"), (3, "a\nb"), (4, '"\r\n,')]
    df = spark.createDataFrame(rows, "id long, text string")
    assert sorted(map(tuple, csv_round_trip(df, f"{workdir}/csv").collect())) == rows


def test_integer_token_files_are_custom(spark):
    tables = tables_dir("sf0.1")
    found = format_inference.infer_format_from_content(spark, tables)
    tiles = found.where("object_key like '%tiles%'")
    assert {r.format for r in tiles.select("format").distinct().collect()} <= {"custom"}
