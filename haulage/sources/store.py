"""S3-compatible object stores through Hadoop's s3a file system.

Settings are per bucket (``fs.s3a.bucket.<name>.*``), so several stores with different
endpoints can be used in one session. Keys come from the caller and are never logged;
with no keys given, Hadoop's credential chain applies.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class BucketNotFoundError(FileNotFoundError):
    """The bucket is not one of the store's buckets or cannot be reached."""


@dataclass(frozen=True)
class StoreSettings:
    endpoint: str
    path_style: bool = True
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)


def bucket_of(uri: str) -> str:
    if not uri.startswith("s3a://"):
        raise ValueError(f"{uri} is not an s3a:// path")
    return uri[len("s3a://"):].split("/", 1)[0]


def configure_bucket(spark: SparkSession, bucket: str, settings: StoreSettings) -> None:
    """Point bucket ``bucket`` at ``settings`` for this session."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    prefix = f"fs.s3a.bucket.{bucket}."
    conf.set(prefix + "endpoint", settings.endpoint)
    conf.set(prefix + "path.style.access", str(settings.path_style).lower())
    if settings.access_key is not None:
        conf.set(prefix + "access.key", settings.access_key)
    if settings.secret_key is not None:
        conf.set(prefix + "secret.key", settings.secret_key)
    log.info("bucket %s uses endpoint %s (path style %s)", bucket, settings.endpoint,
             settings.path_style)


def settings_from_listing(buckets: DataFrame, bucket: str, access_key: str | None = None,
                          secret_key: str | None = None) -> StoreSettings:
    """Store settings of ``bucket`` from a bucket table (bucket_name, endpoint, path_style);
    raises BucketNotFoundError when the bucket is not listed."""
    row = (buckets.where(F.col("bucket_name") == bucket)
           .select("endpoint", "path_style").limit(1).collect())
    if not row:
        raise BucketNotFoundError(f"bucket {bucket} is not a bucket of the store")
    return StoreSettings(row[0]["endpoint"], bool(row[0]["path_style"]), access_key, secret_key)


def require_bucket(spark: SparkSession, uri: str) -> None:
    """Fail before any work when the bucket of ``uri`` cannot be reached."""
    bucket = bucket_of(uri)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"s3a://{bucket}/")
    try:
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        ok = fs.exists(root)
    except Exception as exc:
        raise BucketNotFoundError(f"bucket {bucket} cannot be reached") from exc
    if not ok:
        raise BucketNotFoundError(f"bucket {bucket} does not exist")


def open_bucket(spark: SparkSession, buckets: DataFrame, uri: str, access_key: str | None = None,
                secret_key: str | None = None) -> StoreSettings:
    """Configure the bucket of ``uri`` from the bucket table and check it exists."""
    settings = settings_from_listing(buckets, bucket_of(uri), access_key, secret_key)
    configure_bucket(spark, bucket_of(uri), settings)
    require_bucket(spark, uri)
    return settings


def configure_object_store(spark: SparkSession, endpoint: str, access_key: str | None = None,
                           secret_key: str | None = None, path_style: bool = True,
                           buckets: list[str] | None = None) -> StoreSettings:
    """Point s3a at an S3-compatible endpoint: for the given buckets only, or for every
    bucket of the session when ``buckets`` is None. Keys are never logged."""
    settings = StoreSettings(endpoint, path_style, access_key, secret_key)
    if buckets:
        for b in buckets:
            configure_bucket(spark, b, settings)
        return settings
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.endpoint", endpoint)
    conf.set("fs.s3a.path.style.access", str(path_style).lower())
    if access_key is not None:
        conf.set("fs.s3a.access.key", access_key)
    if secret_key is not None:
        conf.set("fs.s3a.secret.key", secret_key)
    log.info("s3a uses endpoint %s (path style %s)", endpoint, path_style)
    return settings
