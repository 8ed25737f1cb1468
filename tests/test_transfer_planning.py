"""Planning copies before any data moves: waves, outdated copies and new parts of files."""

import datetime as dt
import hashlib

from haulage.plans import delta
from haulage.plans.delta import new_bytes_per_upload
from haulage.plans.staleness import out_of_date_copies

DAY = dt.datetime(2026, 1, 1)
REQUESTS = "request_id long, submitted_at timestamp_ntz, file_type string, read_path string, write_path string"
RUNS = "run_id long, request_id long, started_at timestamp_ntz, status string"
OBJECTS = "object_id long, bucket_name string, object_key string, modified_at timestamp_ntz"


def _at(days):
    return DAY + dt.timedelta(days=days)


def _requests(spark, rows):
    return spark.createDataFrame([(i, _at(day), *rest) for i, day, *rest in rows], REQUESTS)


def test_outdated_copies_through_chains_and_circles(spark):
    requests = _requests(spark, [
        (1, 0, "csv", "s3a://a/in/*", "s3a://b/one"), (2, 0, "csv", "/data/b/one/*.csv", "s3a://b/two"),
        (3, 0, "csv", "s3a://b/two/", "/srv/three"), (4, 0, "csv", "s3a://a/in/f", "s3a://b/fresh"),
        (5, 0, "csv", "s3a://x/q", "s3a://x/p"), (6, 0, "csv", "s3a://x/p", "s3a://x/q"),
        (7, 0, "csv", "s3a://y/same", "s3a://y/same")])
    runs = spark.createDataFrame([
        (1, 1, _at(1), "succeeded"), (2, 2, _at(2), "SUCCEEDED"), (3, 3, _at(3), "SUCCEEDED"),
        (4, 4, _at(9), "SUCCEEDED"), (5, 1, _at(9), "FAILED"), (6, 5, _at(2), "SUCCEEDED"),
        (7, 6, _at(2), "SUCCEEDED"), (8, 7, _at(2), None)], RUNS)
    objects = spark.createDataFrame([
        (1, "a", "in/f.csv", _at(5)), (2, "a", "in/_tmp.csv", _at(20)), (3, "a", "in/f.txt", _at(20))], OBJECTS)
    got = out_of_date_copies(requests, runs, objects).collect()
    assert {r.location: (r.run_id, r.hops) for r in got} == {"b/one": (1, 0), "b/two": (2, 1), "/srv/three": (3, 2)}


def _chunks(lines):
    chunks, current = [], ""
    for line in lines:
        current += line + "\n"
        if hashlib.sha256(line.encode()).hexdigest().startswith("0"):
            chunks, current = [*chunks, current], ""
    return chunks + [current] * bool(current)


def test_only_changed_chunks_are_new(spark, monkeypatch):
    monkeypatch.setattr(delta, "BLOCK_LINES", 7)  # files over many blocks, chunks across their borders
    first = [f"line {i} ü" for i in range(300)]
    versions = {1: first, 2: ["added at the start", *first], 3: first, 4: first[:150] + ["x"] + first[150:] + first,
                5: ["same"] * 100}
    rows = [(i, n + 1, line, "\n") for i, lines in versions.items() for n, line in enumerate(lines)]
    rows += rows[:20] + [(3, 999, "", ""), (6, 1, "", "")]  # repeated rows; last lines that add no byte
    objects = spark.createDataFrame([(i, "b", f"k{i}", _at(i)) for i in range(1, 8)], OBJECTS)
    objects = objects.selectExpr("*", "0L size_bytes", "'' etag", "'' content_type")
    got = new_bytes_per_upload(spark.createDataFrame(rows, "object_id long, line_no long, line string, eol string"),
                               objects.union(objects))
    held, want = set(), {6: (0, 0, 0)}
    for i, lines in versions.items():
        chunks = _chunks(lines)
        want[i] = (len(chunks), sum(len(c.encode()) for c in chunks), sum(len(c.encode()) for c in set(chunks) - held))
        held |= set(chunks)
    assert {r.object_id: (r.chunks, r.total_bytes, r.new_bytes) for r in got.collect()} == want
    assert want[3][2] == 0 < want[2][2] < want[2][1] / 4
