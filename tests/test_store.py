"""Object-store settings: per-bucket endpoints, keys never in logs or reprs."""

import logging

import pytest

from haulage.sources.store import (
    BucketNotFoundError,
    bucket_of,
    configure_bucket,
    configure_object_store,
    settings_from_listing,
)

# Made-up credentials for the test.
ACCESS, SECRET = "test-access-key-123", "test-secret-key-456"


def test_bucket_settings_and_no_key_in_logs(spark, caplog):
    buckets = spark.createDataFrame([("landing", "https://store.example.invalid:9000", True)],
                                    "bucket_name string, endpoint string, path_style boolean")
    with caplog.at_level(logging.INFO):
        s = settings_from_listing(buckets, "landing", ACCESS, SECRET)
        configure_bucket(spark, "landing", s)
        configure_object_store(spark, "https://other.example.invalid", ACCESS, SECRET,
                               buckets=["scratch"])
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.bucket.landing.endpoint") == "https://store.example.invalid:9000"
    assert conf.get("fs.s3a.bucket.landing.path.style.access") == "true"
    assert conf.get("fs.s3a.bucket.scratch.access.key") == ACCESS
    assert ACCESS not in caplog.text and SECRET not in caplog.text
    assert ACCESS not in repr(s) and SECRET not in repr(s)
    with pytest.raises(BucketNotFoundError):
        settings_from_listing(buckets, "nosuch-bucket")


def test_bucket_of():
    assert bucket_of("s3a://landing/a/b") == "landing"
    with pytest.raises(ValueError):
        bucket_of("/data/landing/a")


def test_copy_through_a_mounted_bucket_and_missing_bucket(spark, workdir):
    """A Hadoop view-file-system mount stands in for the store: s3a://<bucket> is a local
    folder, so the copy runs end to end without a server."""
    import os

    from haulage.operators.transfer import copy_dataset
    from haulage.sources.store import open_bucket
    from tests.fixtures import write_lines

    bucket = "mounted" + os.path.basename(workdir).replace("_", "").replace("-", "").lower()
    os.makedirs(f"{workdir}/store")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme")
    conf.set("fs.s3a.impl.disable.cache", "true")
    conf.set("mapreduce.outputcommitter.factory.scheme.s3a",
             "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitterFactory")
    conf.set(f"fs.viewfs.mounttable.{bucket}.linkFallback", f"file://{workdir}/store")
    buckets = spark.createDataFrame([(bucket, "https://store.example.invalid", True)],
                                    "bucket_name string, endpoint string, path_style boolean")
    write_lines(f"{workdir}/local/a.txt", ["x", "y"])
    open_bucket(spark, buckets, f"s3a://{bucket}/up", ACCESS, SECRET)
    up = copy_dataset(spark, "text", f"{workdir}/local", f"s3a://{bucket}/up")
    assert sorted(r.value for r in up.collect()) == ["x", "y"]
    down = copy_dataset(spark, "text", f"s3a://{bucket}/up", f"{workdir}/down")
    assert sorted(r.value for r in down.collect()) == ["x", "y"]
    with pytest.raises(BucketNotFoundError):
        open_bucket(spark, buckets, "s3a://nosuch-bucket/x", ACCESS, SECRET)
