"""File selection: which files a dataset path names, for every file system.

A path may name a folder, a file, a file without its extension, or a glob. The rules, first
match wins:

* a glob: the files it matches; for a built-in format a trailing '*' gains '.<ext>';
* a folder: built-in formats read the files directly inside whose names end in '.<ext>';
  the custom format reads every file directly inside and in its immediate subfolders;
* ``P.<ext>`` is a file: that file (a missing extension is completed);
* ``P`` is a file: read it if its name carries the format's extension (or for the custom
  format, whatever it is called), else refuse it as the wrong extension;
* otherwise the path is not found.

Names starting with '_' or '.' (markers, checksums, temporary folders) are never read.
Listing happens on the driver through the Hadoop FileSystem API, the same way Spark builds
its file index; the rows themselves are then read by a single distributed scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.formats import Format, get_format
from haulage.sources.files import read_custom, read_format

GLOB_CHARS = set("*?[{")
STORE_OF_PATH = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?)?")


class InputNotFoundError(FileNotFoundError):
    """The path names nothing readable."""


class WrongExtensionError(ValueError):
    """The path names a file of another format."""


@dataclass(frozen=True)
class ResolvedInput:
    kind: str                      # 'folder', 'file' or 'glob'
    pattern: str                   # the completed path or pattern, as the rules state it
    scan_paths: tuple[str, ...]    # what the scan is given: files, or a folder pattern
    files: tuple[str, ...] = ()    # the files, when known without a folder listing
    one_level: bool = False        # a folder scan that also reads immediate subfolders

    def list_files(self, spark: SparkSession) -> tuple[str, ...]:
        """The selected files; for a folder this lists it (the scan does not need it)."""
        if self.files or self.kind != "folder":
            return self.files
        out: list[str] = []
        systems = FileSystems(spark)
        for pattern in self.scan_paths:
            gp, gfs = systems.locate(pattern)
            out.extend(_files_of(gfs, gfs.globStatus(gp), enter_folders=self.one_level))
        return tuple(sorted(out))


class FileSystems:
    """Hadoop file systems, each opened once: that takes far longer than to ask one for a file."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._opened: dict[str, object] = {}

    def locate(self, path: str):
        """(Hadoop path, its file system)."""
        p = self._path(path)
        store = STORE_OF_PATH.match(path)[0]
        if store not in self._opened:
            self._opened[store] = p.getFileSystem(self._conf)
        return p, self._opened[store]


def is_hidden_name(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


def _has_extension(name: str, fmt: Format) -> bool:
    """The last suffix is the extension, or it precedes a compression suffix."""
    parts = name.split(".")
    return len(parts) > 1 and fmt.extension in parts[1:]


def _files_of(fs, statuses, *, enter_folders: bool) -> list[str]:
    out = []
    for st in statuses or []:
        name = st.getPath().getName()
        if is_hidden_name(name):
            continue
        if st.isFile():
            out.append(st.getPath().toString())
        elif enter_folders and st.isDirectory():
            for child in fs.listStatus(st.getPath()):
                if child.isFile() and not is_hidden_name(child.getPath().getName()):
                    out.append(child.getPath().toString())
    return sorted(out)


def _any_visible_file(fs, statuses, *, enter_folders: bool) -> bool:
    """True as soon as one non-hidden file is found (stops early on big folders)."""
    for st in statuses or []:
        if is_hidden_name(st.getPath().getName()):
            continue
        if st.isFile():
            return True
        if enter_folders and st.isDirectory():
            for child in fs.listStatus(st.getPath()):
                if child.isFile() and not is_hidden_name(child.getPath().getName()):
                    return True
    return False


# A folder is scanned through a pattern that skips hidden names, so Spark lists the folder
# itself (in parallel for many paths) instead of receiving every file from the driver.
VISIBLE = "[^_.]*"


def resolve_input(spark: SparkSession, fmt: str, path: str, systems: FileSystems | None = None) -> ResolvedInput:
    """Apply the selection rules to ``path``: what to scan, and the files when they are
    known without listing a folder. Calls for many paths can share their ``systems``."""
    f = get_format(fmt)
    systems = systems or FileSystems(spark)
    p, fs = systems.locate(path)
    last = path.rstrip("/").rsplit("/", 1)[-1]
    if GLOB_CHARS & set(last) or GLOB_CHARS & set(path):
        pattern = path + "." + f.extension if (not f.is_custom and path.endswith("*")) else path
        gp, gfs = systems.locate(pattern)
        files = _files_of(gfs, gfs.globStatus(gp), enter_folders=f.is_custom)
        if not files:
            raise InputNotFoundError(f"no files match {pattern}")
        return ResolvedInput("glob", pattern, tuple(files), tuple(files))
    if fs.isDirectory(p):
        base = path.rstrip("/")
        if f.is_custom:
            pattern, scan = base + "/*", f"{base}/{VISIBLE}"
        else:
            pattern, scan = f"{base}/*.{f.extension}", f"{base}/{VISIBLE}.{f.extension}"
        sp, sfs = systems.locate(scan)
        if not _any_visible_file(sfs, sfs.globStatus(sp), enter_folders=f.is_custom):
            raise InputNotFoundError(f"no {f.name} files directly in {path}")
        return ResolvedInput("folder", pattern, (scan,), one_level=f.is_custom)
    if not f.is_custom:
        with_ext = path + "." + f.extension
        wp, wfs = systems.locate(with_ext)
        if wfs.isFile(wp):
            return ResolvedInput("file", with_ext, (wp.toString(),), (wp.toString(),))
    if fs.isFile(p):
        if f.is_custom or _has_extension(last, f):
            return ResolvedInput("file", path, (p.toString(),), (p.toString(),))
        raise WrongExtensionError(f"{path} is not a {f.name} file")
    raise InputNotFoundError(f"{path} does not exist")


def read_dataset(spark: SparkSession, fmt: str, paths: str | Sequence[str], *,
                 multiline: bool | None = None, schema=None, with_path: bool = False,
                 **options) -> DataFrame:
    """Select the files each path names and read them all in one scan.

    With ``with_path`` a ``path`` column holds each row's source file.
    """
    if isinstance(paths, str):
        paths = [paths]
    scan: list[str] = []
    systems = FileSystems(spark)
    for path in paths:
        scan.extend(resolve_input(spark, fmt, path, systems).scan_paths)
    return read_format(spark, fmt, scan, multiline=multiline, schema=schema,
                       with_path=with_path, **options)


def _listed_by_spark(name: str) -> bool:
    """Whether Spark enters a folder of this name by itself when it lists a tree."""
    return not is_hidden_name(name) or name.startswith(("_metadata", "_common_metadata")) \
        or name.startswith("_") and "=" in name


def read_every_folder(spark: SparkSession, root: str, hidden_folders: Sequence[str] = ()) -> DataFrame:
    """Every folder below ``root`` read in the custom format: (folder, Value), with the folder's path
    relative to ``root``.

    Each file is read once. By the selection rules its lines belong to the folder that holds it and,
    unless that folder's name is hidden, to the one above. Spark lists the tree in parallel and does not
    enter hidden folders, so those that count as folders of their own are named in ``hidden_folders``.
    """
    root = root.rstrip("/")
    apart = [f"{root}/{f}" for f in hidden_folders if not _listed_by_spark(f.rsplit("/", 1)[-1])]
    lines = read_custom(spark, [root, *apart], with_path=True, recursiveFileLookup=True)
    base = FileSystems(spark).locate(root)[0].toUri().getPath()
    inner = F.substr(F.regexp_replace("path", "^[^:/]+:(//[^/]*)?", ""), F.lit(len(base) + 2))
    names = F.split(inner, "/")

    def visible(from_end: int):
        return ~F.element_at(names, -from_end).rlike("^[_.]")

    holder = F.when(F.size(names) > 1, F.array_join(F.slice(names, F.lit(1), F.size(names) - 1), "/"))
    above = F.when(F.size(names) > 2, F.when(visible(2), F.array_join(F.slice(names, F.lit(1), F.size(names) - 2), "/")))
    return (lines.where(visible(1))
            .select(F.explode(F.array_compact(F.array(holder, above))).alias("folder"), "Value"))


def read_partitioned(spark: SparkSession, fmt: str, base: str, paths: Sequence[str] | None = None,
                     **options) -> DataFrame:
    """Read a key=value folder tree under ``base`` (all of it, or the given files), with the
    folder keys as typed columns (dt=2026-01-31 becomes a date). Catalyst prunes folders
    when the query filters on those columns."""
    return read_format(spark, fmt, list(paths) if paths else base, basePath=base, **options)
