"""Plan properties that matter at scale: pruned scans and shuffle-free copies."""

import datetime as dt
import re

from haulage.plans import lines
from haulage.plans.coverage import files_not_read
from haulage.plans.staleness import latest_copies, newest_file_read
from haulage.sources.selection import read_dataset
from tests.conftest import tables_dir
from tests.fixtures import write_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_job_reads_only_the_columns_it_uses(spark):
    d = tables_dir()
    df = lines.json_line_health(spark.read.parquet(f"{d}/file_lines.parquet"),
                                spark.read.parquet(f"{d}/objects.parquet"))
    plan = _plan(df)
    line_scans = [s for s in plan.split("\n") if "file_lines" in s and "ReadSchema" in s]
    assert line_scans and all("eol" not in s for s in line_scans)


def test_copy_scan_has_no_shuffle(spark, workdir):
    write_lines(f"{workdir}/src/a.json", ['{"a": 1}', '{"a": 2}'])
    df = read_dataset(spark, "json", f"{workdir}/src")
    assert "Exchange" not in _plan(df)


def _joins_of_keys(plan: str) -> set[str]:
    """The kinds of join in which lookup keys meet."""
    return set(re.findall(r"(\w+Join) \[[^\]]*\bkey#", plan))


def _store(spark):
    """A listing, the requests that copy from it and their runs, each with one made-up row."""
    day = dt.datetime(2026, 1, 1)
    return (spark.createDataFrame([(1, "b", "in/a.csv", 5, day, "e", "text/csv")],
                                  "object_id long, bucket_name string, object_key string, size_bytes long, "
                                  "modified_at timestamp_ntz, etag string, content_type string"),
            spark.createDataFrame([(1, day, "csv", "s3a://b/in/*", "s3a://c/out")],
                                  "request_id long, submitted_at timestamp_ntz, file_type string, read_path string, "
                                  "write_path string"),
            spark.createDataFrame([(1, 1, day, "SUCCEEDED")],
                                  "run_id long, request_id long, started_at timestamp_ntz, status string"))


def test_keys_of_unread_files_are_not_broadcast(spark):
    plan = _plan(files_not_read(*_store(spark)))
    assert _joins_of_keys(plan) == {"SortMergeJoin"}


def test_keys_of_the_newest_files_are_not_broadcast(spark):
    objects, requests, runs = _store(spark)
    plan = _plan(newest_file_read(latest_copies(requests, runs), objects))
    assert _joins_of_keys(plan) == {"SortMergeJoin"}
