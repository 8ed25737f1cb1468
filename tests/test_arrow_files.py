"""Files opened by tasks: one way to local folders, addresses and buckets, with the store's settings."""

import pickle

from pyarrow import fs
from haulage.sources.arrow_files import arrow_files
from haulage.sources.store import StoreSettings, configure_bucket

# Made-up credentials for the test.
ACCESS, SECRET = "made-up-access", "made-up-secret"


def test_buckets_open_with_their_own_settings(spark):
    configure_bucket(spark, "arrow-a", StoreSettings("http://a.example.invalid:9000", True, ACCESS, SECRET))
    configure_bucket(spark, "arrow-b", StoreSettings("b.example.invalid", False, ACCESS, SECRET))
    access = arrow_files(spark, ["s3a://arrow-a/x/", "s3a://arrow-b", "/local", "s3a://arrow-a/y"])
    assert access.stores["arrow-a"] == {
        "endpoint_override": "a.example.invalid:9000", "scheme": "http", "access_key": ACCESS,
        "secret_key": SECRET, "force_virtual_addressing": False}
    assert access.stores["arrow-b"]["scheme"] == "https" and access.stores["arrow-b"]["force_virtual_addressing"]
    assert SECRET not in repr(access)
    # The settings travel to the tasks; nothing is contacted before a file is opened.
    filesystem, inner = pickle.loads(pickle.dumps(access)).locate("s3a://arrow-a/x/f.parquet")
    assert isinstance(filesystem, fs.S3FileSystem) and inner == "arrow-a/x/f.parquet"
