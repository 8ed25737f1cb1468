"""The files each request would read, decided from a listing built here."""

import datetime as dt

from haulage.plans import resolution

OBJ = ("object_id bigint, bucket_name string, object_key string, size_bytes bigint, "
       "modified_at timestamp_ntz, etag string, content_type string")
REQ = ("request_id bigint, submitted_at timestamp_ntz, submitted_by string, file_type string, "
       "read_path string, write_path string, arg4 string, arg5 string")
T = dt.datetime(2026, 1, 1)


def test_selection_rules(spark):
    keys = ["in/a.csv", "in/b.csv", "in/_hidden.csv", "in/c.json", "in/sub/d.csv",
            "in/sub/e.txt", "logs/x.txt", "tiles/t1", "tiles/more/t2", "tiles/more/_t3",
            "tiles/.t4", "feed/f.json", "feed/g.json"]
    objects = spark.createDataFrame([(i, "landing", k, 1, T, "e", None)
                                     for i, k in enumerate(keys)], OBJ)
    buckets = spark.createDataFrame([("landing",)], "bucket_name string")
    reqs = spark.createDataFrame([
        (1, T, "u", "csv", "/data/landing/in", "/srv/o1", None, None),          # folder
        (2, T, "u", "csv", "/data/landing/in/a", "/srv/o2", None, None),        # completed
        (3, T, "u", "json", "/data/landing/in/a.csv", "/srv/o3", None, None),   # wrong ext
        (4, T, "u", "text", "/data/landing/nothing", "/srv/o4", None, None),    # not found
        (5, T, "u", "custom", "/data/landing/tiles", "/srv/o5", None, None),    # one level
        (6, T, "u", "json", "s3a://landing/feed/*", "/srv/o6", None, None),     # glob + ext
        (7, T, "u", "csv", "s3a://landing/in/c.json", "/srv/o7", None, None),   # mismatch
        (8, T, "u", "text", "s3a://landing/logs", "/srv/o8", None, None),       # store folder
        (9, T, "u", "orc", "/data/landing/in", "/srv/o9", None, None),          # no files
    ], REQ)
    got = {}
    for r in resolution.input_files(reqs, objects, buckets).collect():
        got.setdefault(r.request_id, set()).add((r.outcome, r.path))
    assert got == {
        1: {("selected", "/data/landing/in/a.csv"), ("selected", "/data/landing/in/b.csv")},
        2: {("selected", "/data/landing/in/a.csv")},
        3: {("wrong_extension", None)},
        4: {("not_found", None)},
        5: {("selected", "/data/landing/tiles/t1"), ("selected", "/data/landing/tiles/more/t2")},
        6: {("selected", "s3a://landing/feed/f.json"), ("selected", "s3a://landing/feed/g.json")},
        7: {("mismatch", None)},
        8: {("selected", "s3a://landing/logs/x.txt")},
        9: {("no_files", None)},
    }
