"""File selection rules: folders by extension, completed extensions, globs, refusals."""

import os

import pytest

from haulage.sources.files import LISTING_TASKS, few_listing_tasks, read_text
from haulage.sources.selection import (
    InputNotFoundError,
    WrongExtensionError,
    FileSystems,
    read_dataset,
    read_every_folder,
    resolve_input,
)
from tests.fixtures import write_lines


@pytest.fixture()
def tree(workdir):
    w = workdir
    write_lines(f"{w}/d/a.txt", ["a1", "a2"])
    write_lines(f"{w}/d/b.txt", ["b1"], eol="\r\n", final_eol=False)
    write_lines(f"{w}/d/c.csv", ["c1"])
    write_lines(f"{w}/d/_hidden.txt", ["h"])
    write_lines(f"{w}/d/.dot.txt", ["h"])
    write_lines(f"{w}/d/sub/s.txt", ["s1"])
    write_lines(f"{w}/d/sub/deeper/x.txt", ["x1"])
    write_lines(f"{w}/d/_tmp/t.txt", ["t1"])
    write_lines(f"{w}/d/noext", ["n1,tok"])
    write_lines(f"{w}/d/z.txt.gz", ["g1"], compress=True)
    write_lines(f"{w}/e/only.csv", ["x"])
    return w


def values(df):
    return sorted(r[0] for r in df.collect())


def test_folder_reads_only_its_own_files_with_the_extension(spark, tree):
    res = resolve_input(spark, "text", f"{tree}/d/")
    assert res.kind == "folder"
    assert sorted(os.path.basename(f) for f in res.list_files(spark)) == ["a.txt", "b.txt"]
    assert values(read_dataset(spark, "TEXT", f"{tree}/d")) == ["a1", "a2", "b1"]


def test_custom_folder_enters_one_level_and_skips_hidden(spark, tree):
    got = values(read_dataset(spark, "custom", f"{tree}/d"))
    assert got == sorted(["a1", "a2", "b1", "c1", "n1,tok", "s1", "g1"])


def test_missing_extension_is_completed(spark, tree):
    res = resolve_input(spark, "csv", f"{tree}/d/c")
    assert res.kind == "file" and res.files[0].endswith("/d/c.csv")


def test_wrong_extension_and_not_found(spark, tree):
    with pytest.raises(WrongExtensionError):
        resolve_input(spark, "json", f"{tree}/d/a.txt")
    with pytest.raises(InputNotFoundError):
        resolve_input(spark, "json", f"{tree}/nothing")
    with pytest.raises(InputNotFoundError):
        resolve_input(spark, "json", f"{tree}/e")  # a folder without JSON files


def test_trailing_star_gains_the_extension(spark, tree):
    res = resolve_input(spark, "text", f"{tree}/d/*")
    assert res.pattern.endswith("*.txt")
    assert sorted(os.path.basename(f) for f in res.files) == ["a.txt", "b.txt"]


def test_compressed_file_by_name(spark, tree):
    assert values(read_dataset(spark, "text", f"{tree}/d/z.txt.gz")) == ["g1"]


def test_unknown_format_is_refused(spark, tree):
    from haulage.formats import UnknownFormatError
    with pytest.raises(UnknownFormatError):
        resolve_input(spark, "txt", f"{tree}/d")


def test_every_folder_is_read_in_one_scan(spark, tree):
    write_lines(f"{tree}/d/_k=1/k.txt", ["k1"])
    got = read_every_folder(spark, tree, ["d/_tmp", "d/_k=1"])
    assert len(got.inputFiles()) == len(set(got.inputFiles()))
    assert sorted(map(tuple, got.collect())) == sorted(
        [("d", v) for v in ("a1", "a2", "b1", "c1", "n1,tok", "g1", "s1")]
        + [("d/sub", "s1"), ("d/sub", "x1"), ("d/sub/deeper", "x1"), ("d/_tmp", "t1"), ("d/_k=1", "k1"), ("e", "x")])


def test_a_file_system_is_opened_once_for_many_paths(spark, tree):
    systems = FileSystems(spark)
    for name in ("a.txt", "b.txt", "b"):
        assert resolve_input(spark, "text", f"{tree}/d/{name}", systems).kind == "file"
    assert systems.locate(f"{tree}/d")[1] is systems.locate(f"{tree}/e")[1]


def test_many_paths_are_listed_by_few_tasks(spark, workdir):
    paths = [f"{workdir}/many/{i}.txt" for i in range(300)]
    for path in paths:
        write_lines(path, ["x"])
    context, before = spark.sparkContext, spark.conf.get(LISTING_TASKS)
    context.setJobGroup("many-paths", "")
    lines = read_text(spark, paths)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("many-paths") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(stage.numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert lines.count() == 300
    with few_listing_tasks(spark), few_listing_tasks(spark):
        pass
    assert spark.conf.get(LISTING_TASKS) == before
