"""Listing jobs on a listing built here, with repeated rows and re-uploads."""

import datetime as dt

from haulage.plans import listing

SCHEMA = ("object_id bigint, bucket_name string, object_key string, size_bytes bigint, "
          "modified_at timestamp_ntz, etag string, content_type string")


def t(h):
    return dt.datetime(2026, 1, 1, h)


def objects(spark):
    return spark.createDataFrame([
        (1, "b", "k", 10, t(1), "AA", None),
        (1, "b", "k", 10, t(1), "AA", None),      # listed twice
        (2, "b", "k", 20, t(3), "bb", None),      # re-upload, current
        (3, "b", "k", 30, t(3), "cc", None),      # same time, higher id wins
        (4, "c", "copy/k", 30, t(2), "CC", None),  # byte copy of object 3
        (5, "b", "_SUCCESS", 0, t(0), "dd", None),
        (6, "b", "k ", 1, t(0), "ee", None),      # trailing blank is another key
    ], SCHEMA)


def test_current_and_versions(spark):
    got = {(r.bucket_name, r.object_key): (r.object_id, r.versions, r.previous_modified_at)
           for r in listing.latest_versions(objects(spark)).collect()}
    assert got[("b", "k")] == (3, 3, t(3))
    assert got[("b", "k ")] == (6, 1, None)


def test_duplicates_by_etag_and_size(spark):
    rows = listing.duplicate_objects(objects(spark)).collect()
    assert sorted((r.bucket_name, r.object_key, r.etag, r.group_size) for r in rows) == [
        ("b", "k", "cc", 2), ("c", "copy/k", "cc", 2)]


def test_summary_by_prefix(spark):
    got = {(r.bucket_name, r.prefix): (r.objects, r.bytes, r.hidden, r.markers)
           for r in listing.summary_by_prefix(objects(spark)).collect()}
    assert got[("b", "k")] == (1, 30, 0, 0)
    assert got[("b", "_SUCCESS")] == (1, 0, 1, 1)
    assert got[("c", "copy/k")] == (1, 30, 0, 0)
