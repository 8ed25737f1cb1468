"""Destination checks and backups: a refused write leaves existing data untouched."""

import os

import pytest

from haulage.operators.sinks import (
    BackupError,
    DestinationIsFileError,
    OverlapError,
    write_dataset,
    write_parquet,
)
from haulage.operators.transfer import CopyReport, copy_dataset
from haulage.sources.files import read_parquet, read_text
from tests.fixtures import write_lines


def test_destination_that_is_a_file_is_refused(spark, workdir):
    target = write_lines(f"{workdir}/existing.parquet", ["keep me"])
    df = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(DestinationIsFileError):
        write_dataset(df, "parquet", target)
    assert open(target).read() == "keep me\n"


def test_destination_above_the_source_is_refused(spark, workdir):
    write_lines(f"{workdir}/src/a.txt", ["one"])
    with pytest.raises(OverlapError):
        copy_dataset(spark, "text", f"{workdir}/src", workdir)
    with pytest.raises(OverlapError):
        copy_dataset(spark, "text", f"{workdir}/src", f"{workdir}/src")
    assert open(f"{workdir}/src/a.txt").read() == "one\n"


def test_backup_is_written_before_the_overwrite(spark, workdir):
    old = spark.createDataFrame([(1, "old")], "n int, s string")
    new = spark.createDataFrame([(2, "new")], "n int, s string")
    write_parquet(old, f"{workdir}/dest")
    write_dataset(new, "parquet", f"{workdir}/dest", backup_path=f"{workdir}/bak")
    assert [tuple(r) for r in read_parquet(spark, f"{workdir}/bak").collect()] == [(1, "old")]
    assert [tuple(r) for r in read_parquet(spark, f"{workdir}/dest").collect()] == [(2, "new")]


def test_failed_backup_stops_the_overwrite(spark, workdir):
    write_lines(f"{workdir}/dest/part-0.txt", ["not parquet"])
    new = spark.createDataFrame([(2,)], "n int")
    with pytest.raises(BackupError):
        write_dataset(new, "parquet", f"{workdir}/dest", backup_path=f"{workdir}/bak")
    assert open(f"{workdir}/dest/part-0.txt").read() == "not parquet\n"


def test_backup_inside_destination_is_refused_and_missing_destination_needs_none(spark, workdir):
    df = spark.createDataFrame([(1,)], "n int")
    write_parquet(df, f"{workdir}/dest")
    with pytest.raises(OverlapError):
        write_dataset(df, "parquet", f"{workdir}/dest", backup_path=f"{workdir}/dest/bak")
    write_dataset(df, "parquet", f"{workdir}/fresh", backup_path=f"{workdir}/bak2")
    assert not os.path.exists(f"{workdir}/bak2")


def test_copy_reports_schema_and_preview(spark, workdir):
    write_lines(f"{workdir}/src/a.txt", [f"line {i}" for i in range(30)], eol="\r")
    report = CopyReport("", [], "")
    back = copy_dataset(spark, "text", f"{workdir}/src", f"{workdir}/out", report=report)
    assert report.schema == [("value", "string", True)]
    assert len(report.preview) == 20
    assert sorted(r.value for r in back.collect()) == sorted(f"line {i}" for i in range(30))
    assert sorted(r.value for r in read_text(spark, f"{workdir}/out").collect()) == \
        sorted(f"line {i}" for i in range(30))


def test_save_modes(spark, workdir):
    a = spark.createDataFrame([(1,)], "n int")
    b = spark.createDataFrame([(2,)], "n int")
    got = {}
    for mode in ("overwrite", "append", "ignore", "error"):
        dest = f"{workdir}/{mode}"
        write_parquet(a, dest)
        if mode == "error":
            with pytest.raises(Exception, match="(?i)already exists"):
                write_dataset(b, "parquet", dest, mode=mode)
        else:
            write_dataset(b, "parquet", dest, mode=mode)
        got[mode] = sorted(r.n for r in read_parquet(spark, dest).collect())
    assert got == {"overwrite": [2], "append": [1, 2], "ignore": [1], "error": [1]}


def test_json_defaults_to_lines_and_documents_are_an_option(spark, workdir):
    write_lines(f"{workdir}/j/a.json", ['{"a": 1}', '{"a": 2}'])
    write_lines(f"{workdir}/d/b.json", ["[", ' {"a": 3},', ' {"a": 4}', "]"])
    from haulage.sources.files import read_json
    assert sorted(r.a for r in read_json(spark, f"{workdir}/j").collect()) == [1, 2]
    assert sorted(r.a for r in read_json(spark, f"{workdir}/d", multiline=True).collect()) == [3, 4]


def test_json_with_nothing_parsable_keeps_every_record_as_corrupt(spark, workdir):
    from haulage.sources.files import read_json
    write_lines(f"{workdir}/j/a.json", ["[", ' {"a": 3,}', "", "]"])
    rows = read_json(spark, f"{workdir}/j").collect()
    assert sorted(r._corrupt_record for r in rows) == sorted(["[", ' {"a": 3,}', "]"])
    back = copy_dataset(spark, "json", f"{workdir}/j", f"{workdir}/copy")
    assert sorted(r._corrupt_record for r in back.collect()) == sorted(["[", ' {"a": 3,}', "]"])


def test_backup_inside_the_source_folder_is_refused(spark, workdir):
    write_lines(f"{workdir}/src/a.txt", ["new"])
    write_lines(f"{workdir}/dest/part-0.txt", ["old"])
    with pytest.raises(OverlapError):
        copy_dataset(spark, "text", f"{workdir}/src", f"{workdir}/dest",
                     backup_path=f"{workdir}/src/bak")
    assert open(f"{workdir}/dest/part-0.txt").read() == "old\n"
    assert not os.path.exists(f"{workdir}/src/bak")


def test_overlap_found_for_paths_with_spaces(spark, workdir):
    write_lines(f"{workdir}/s p/a é.txt", ["one"])
    with pytest.raises(OverlapError):
        copy_dataset(spark, "text", f"{workdir}/s p", f"{workdir}/s p")
    assert open(f"{workdir}/s p/a é.txt").read() == "one\n"
