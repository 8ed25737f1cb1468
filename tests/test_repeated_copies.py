"""Copies that run again over a changing store, copies of differing layouts and CSV line ends."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulage.operators.incremental import copy_changed, last_success, read_copied
from haulage.operators.transfer import copy_merged_parquet
from haulage.plans.coverage import files_not_read
from haulage.sources.files import read_csv

FILES = "bucket_name string, object_key string, modified_at timestamp_ntz, text string"


def _day(n):
    return dt.datetime(2026, 1, n)


def _rows(files):
    return files.select("bucket_name", "object_key", F.explode(F.split("text", " ")).alias("value"))


def _stopped(files):
    return _rows(files).withColumn("value", F.when(F.col("value") == "stop", F.raise_error(F.lit("planned")))
                                   .otherwise(F.col("value")))


def _held(spark, destination):
    return sorted((r.object_key, r.value, r.run_started_at.day) for r in read_copied(spark, destination).collect())


def test_only_changed_files_are_copied_again(spark, workdir):
    first = [("b", "same", _day(1), "x x"), ("b", "changed", _day(1), "old rows"), ("b", "emptied", _day(2), "y")]
    copy_changed(spark.createDataFrame(first, FILES), _rows, workdir, _day(3))
    assert _held(spark, workdir) == [("changed", "old", 3), ("changed", "rows", 3), ("emptied", "y", 3),
                                     ("same", "x", 3), ("same", "x", 3)]
    before = {f: f.stat().st_mtime_ns for f in Path(workdir).rglob("*.parquet")}
    second = [("b", "same", _day(1), "x x"), ("b", "changed", _day(3), "new stop"), ("b", "emptied", _day(4), None)]
    files = spark.createDataFrame(second, FILES)
    with pytest.raises(Exception, match="planned"):
        copy_changed(files, _stopped, workdir, _day(5))
    # The stopped run is not seen, and the next one copies what was written since the last success.
    assert last_success(spark, workdir) == _day(3)
    assert ("changed", "old", 3) in _held(spark, workdir)
    copy_changed(files, _rows, workdir, _day(6))
    assert _held(spark, workdir) == [("changed", "new", 6), ("changed", "stop", 6), ("same", "x", 3), ("same", "x", 3)]
    assert all(f.stat().st_mtime_ns == time for f, time in before.items())
    with pytest.raises(ValueError, match="already succeeded"):
        copy_changed(files, _rows, workdir, _day(6))


def test_parquet_files_with_different_columns(spark, workdir):
    spark.sql("select 1 as a, 'x' as b").write.parquet(f"{workdir}/1.parquet")
    spark.sql("select 2 as a, map('k', 1) as c").write.parquet(f"{workdir}/2.parquet")
    needed = spark.sql("select 1 as a, date'2026-01-01' as d").schema
    for order in ((1, 2), (2, 1)):
        copy = copy_merged_parquet(spark, [f"{workdir}/{n}.parquet" for n in order], f"{workdir}/out", required=needed)
        assert sorted(map(tuple, copy.select("a", "b", "c", "d").collect())) == [
            (1, "x", None, None), (2, None, {"k": 1}, None)]
    spark.sql("select 'text' as a").write.parquet(f"{workdir}/3.parquet")
    with pytest.raises(Exception, match="(?i)merge"):
        copy_merged_parquet(spark, [f"{workdir}/1.parquet", f"{workdir}/3.parquet"], f"{workdir}/out")
    assert spark.read.parquet(f"{workdir}/out").count() == 2


def test_csv_values_keep_their_line_breaks(spark, workdir):
    texts = {"lf": 'a,"1\n2"\nb,"3\r\n4"\nc,5\n', "crlf": 'd,"1\r\n2"\r\ne,"3\n4"\r\nf,5\r\ng,6', "cr": 'h,"1\r2"\ri,3\r',
             "one": "j,1\r", "open": "k,1"}
    for name, text in texts.items():
        Path(workdir, f"{name}.csv").write_bytes(text.encode())
    found = read_csv(spark, workdir, schema="_c0 string, _c1 string").collect()
    assert sorted(map(tuple, found)) == [
        ("a", "1\n2"), ("b", "3\r\n4"), ("c", "5"), ("d", "1\r\n2"), ("e", "3\n4"), ("f", "5"), ("g", "6"),
        ("h", "1\r2"), ("i", "3"), ("j", "1"), ("k", "1")]


def test_files_meet_the_requests_that_select_them(spark):
    keys = ["in/a.csv", "in/b.csv", "in/sub/c.csv", "in/d.txt", "in/e+(1).json", "f.dat", "in/.h.csv", "in/g.csv"]
    objects = spark.createDataFrame([(n, "b", key, 1, _day(5), "e", None) for n, key in enumerate(keys)], """
        object_id long, bucket_name string, object_key string, size_bytes long, modified_at timestamp_ntz,
        etag string, content_type string""")
    reads = [("s3a://b/in/a.csv", "text"), ("/data/b/in/b", "csv"), ("s3a://b/*/sub/*", "CSV"), ("s3a://b/in/", "text"),
             ("s3a://b/in/e+(*", "json"), ("/data/b", "custom"), ("s3a://b/in/g", "csv")]
    requests = spark.createDataFrame([(n, _day(1), "u", fmt, path, "w", None, None)
                                      for n, (path, fmt) in enumerate(reads)], """
        request_id long, submitted_at timestamp_ntz, submitted_by string, file_type string, read_path string,
        write_path string, arg4 string, arg5 string""")
    runs = spark.createDataFrame([(n, "Succeeded", _day(n + 2)) for n in range(len(reads))],
                                 "request_id long, status string, started_at timestamp_ntz")
    found = {r.object_key: r.last_success for r in files_not_read(objects, requests, runs).collect()}
    assert found == {"in/a.csv": _day(2), "in/b.csv": _day(3), "in/sub/c.csv": _day(4), "in/d.txt": _day(5),
                     "in/g.csv": None}
