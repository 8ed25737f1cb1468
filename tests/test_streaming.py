"""Streams survive a stop and restart from their checkpoint: nothing lost, nothing twice."""

import datetime as dt
import os

from haulage.streaming import landing, state
from tests.fixtures import write_lines


def _drain(query):
    query.processAllAvailable()
    query.stop()


def test_text_landing_restart(spark, workdir):
    land = f"{workdir}/landing"
    os.makedirs(land)
    write_lines(f"{land}/1.txt", ["a", "", "b "], eol="\r\n")

    def start():
        lines = landing.text_lines_by_object(landing.landed_text_lines(spark, land, 1))
        return landing.append_to_parquet(lines, f"{workdir}/table", f"{workdir}/ckpt")
    _drain(start())
    write_lines(f"{land}/22.txt", ["c"], eol="\r", final_eol=False)
    _drain(start())
    _drain(start())  # a restart with nothing new adds nothing
    got = sorted((r.object_id, r.value) for r in spark.read.parquet(f"{workdir}/table").collect())
    assert got == [(1, ""), (1, "a"), (1, "b "), (22, "c")]


def test_many_small_files_land_in_one_batch(spark, workdir):
    for i in range(12):
        write_lines(f"{workdir}/landing/{i}.txt", [f"line {i}"])
    lines = landing.landed_text_lines(spark, f"{workdir}/landing", max_bytes_per_trigger=1 << 20)
    _drain(landing.append_to_parquet(lines, f"{workdir}/table", f"{workdir}/ckpt"))
    assert sorted(os.listdir(f"{workdir}/ckpt/commits"))[-1] == "0"
    assert spark.read.parquet(f"{workdir}/table").count() == 12


def test_json_landing_marks_only_malformed_lines(spark, workdir):
    land = f"{workdir}/landing"
    write_lines(f"{land}/f.json", ['{"id": "1", "pages_i": "12"}', " ", '{"id": "2",}'])
    rows = landing.json_lines_with_corrupt(landing.landed_text_lines(spark, land),
                                           "id string, pages_i bigint")
    _drain(landing.append_to_parquet(rows, f"{workdir}/t", f"{workdir}/c"))
    got = [(r.id, r.pages_i, r._corrupt_record, r.source)
           for r in spark.read.parquet(f"{workdir}/t").collect()]
    assert sorted(got, key=repr) == sorted([("1", None, None, "f.json"),
                                            (None, None, '{"id": "2",}', "f.json")], key=repr)


def test_line_counts_count_resent_lines_once(spark, workdir):
    feed = f"{workdir}/feed"
    schema = "object_id bigint, line_no bigint, line string, eol string"
    batches = [[(1, 1, "ab", "\n"), (1, 2, "ü", "\n")],
               [(1, 1, "ab", "\n"), (2, 1, "", "")],   # re-sent line of object 1
               [(1, 3, "x", "")]]

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed + "/*")
        return state.write_changes(state.line_counts(stream), f"{workdir}/changes", f"{workdir}/ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/b{i}")
        if i == 1:
            _drain(start())
    _drain(start())
    got = {r.object_id: (r.lines, r.bytes, r.last_line_no)
           for r in state.latest_rows(spark, f"{workdir}/changes", ["object_id"]).collect()}
    assert got == {1: (3, 5, 3), 2: (1, 0, 1)}


def test_uploads_once_with_notification_counts(spark, workdir):
    feed = f"{workdir}/feed"
    schema = "object_id bigint, bucket_name string, object_key string, etag string, modified_at timestamp_ntz"
    t = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(2, "b", "k", "e", t), (1, "b", "k", "e", t)], schema) \
        .coalesce(1).write.parquet(f"{feed}/a")

    def start():
        stream = spark.readStream.schema(schema).parquet(feed + "/*")
        return state.write_changes(state.upload_notifications(stream), f"{workdir}/ch", f"{workdir}/ck")
    _drain(start())
    spark.createDataFrame([(2, "b", "k", "e", t)], schema).coalesce(1).write.parquet(f"{feed}/b")
    _drain(start())
    rows = state.latest_rows(spark, f"{workdir}/ch", ["bucket_name", "object_key", "etag"]).collect()
    assert [(r.object_id, r.notifications) for r in rows] == [(1, 3)]
