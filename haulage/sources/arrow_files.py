"""Files that Spark tasks open themselves, through Arrow's file systems.

Arrow knows neither the s3a:// scheme nor Hadoop's settings, and tasks can't read those settings. They
are looked up where the job is planned and travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from haulage.sources.store import bucket_of


@dataclass(frozen=True)
class ArrowFiles:
    """Opens local paths, s3a:// paths and the addresses that Arrow knows itself, such as hdfs://."""

    stores: dict[str, dict] = field(default_factory=dict, repr=False)

    def locate(self, path: str):
        """(Arrow file system, path inside it)."""
        from pyarrow import fs
        if path.startswith("s3a://"):
            return fs.S3FileSystem(**self.stores[bucket_of(path)]), path[len("s3a://"):]
        if path.startswith("file:") and not path.startswith("file://"):
            path = path[len("file:"):]
        if "://" not in path:
            return fs.LocalFileSystem(), path
        return fs.FileSystem.from_uri(path)


def _store_arguments(conf, bucket: str) -> dict:
    """Hadoop's settings of a bucket, else of all buckets, as arguments of Arrow's S3 file system. What is
    not set is left to Arrow, keys to its own search for credentials."""
    def setting(name: str) -> str | None:
        return conf.get(f"fs.s3a.bucket.{bucket}.{name}") or conf.get(f"fs.s3a.{name}") or None

    scheme, _, host = (setting("endpoint") or "").rpartition("://")
    if not scheme:
        scheme = "http" if setting("connection.ssl.enabled") == "false" else "https"
    arguments = {"endpoint_override": host or None, "scheme": scheme, "region": setting("endpoint.region"),
                 "access_key": setting("access.key"), "secret_key": setting("secret.key"),
                 "session_token": setting("session.token"),
                 "force_virtual_addressing": bool(host) and setting("path.style.access") != "true"}
    return {name: value for name, value in arguments.items() if value is not None}


def arrow_files(spark: SparkSession, paths: Iterable[str]) -> ArrowFiles:
    """Access for tasks to files under ``paths``."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    buckets = {bucket_of(path) for path in paths if path.startswith("s3a://")}
    return ArrowFiles({bucket: _store_arguments(conf, bucket) for bucket in buckets})
