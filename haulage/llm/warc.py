"""WARC archives: web pages written one gzip member per record, and a sequential reader.

The writer stores an HTTP response per page. A page whose payload another page already holds
becomes a revisit record, which has the response's headers and refers to the other record. The
reader streams an archive: it inflates a member bit by bit, frames each record by its content
length and checks the digests, so a task holds one record and never a whole file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.arrow_batches import in_small_batches
from haulage.scratch import scratch_folder
from haulage.sources.arrow_files import arrow_files
from haulage.tables import load_table

#: An archive file is closed once it holds so many compressed bytes.
FILE_BYTES = 1 << 30
#: Smaller payloads are always stored, even if they repeat.
REVISIT_BYTES = 0
_READ_BYTES = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary, intact boolean")


class WarcFormatError(ValueError):
    """An archive that ends early or breaks the record format."""


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record, not yet compressed: a revisit if ``refers_to`` is given."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": _record_id(page_id)}
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _PROFILE}
    head |= {"WARC-Payload-Digest": f"sha1:{_digest(payload)}",
             "WARC-Block-Digest": f"sha1:{_digest(block)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The stream's bytes, decompressed; an empty chunk marks the end of each gzip member."""
    data, member = stream.read(_READ_BYTES), None
    while data:
        member = member or zlib.decompressobj(wbits=31)
        out = member.decompress(data, _READ_BYTES)
        if out:
            yield out
        data = member.unused_data if member.eof else member.unconsumed_tail
        if member.eof:
            yield b""
            member = None
        data = data or stream.read(_READ_BYTES)
    if member is not None:
        raise WarcFormatError("the archive ends inside a record")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an archive, in order."""
    chunks, held, need, head = _inflated(stream), bytearray(), None, {}
    for chunk in chunks:
        held += chunk
        if need is None:
            at = held.find(b"\r\n\r\n")
            if at >= 0:
                head = _headers(bytes(held[:at]))
                need = int(head["content-length"])
                del held[: at + 4]
        if not chunk:
            if need is None or bytes(held[need:]) != b"\r\n\r\n":
                raise WarcFormatError("a record's length is not its content length")
            yield head, bytes(held[:need])
            held.clear()
            need = None


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``, a path or URI that every
    executor reaches. Returns the files written, path and records.

    Of pages with equal html of ``revisit_bytes`` or more, the one with the smallest id is a
    response and the others revisit it; rows repeated under that id are responses too. Null
    html is empty; null ids and urls are left out of the record, and a page without an id is
    never referred to. Other columns are ignored. Only files that this table lists are complete:
    a task that fails may leave others behind.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = in_small_batches(pages).select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.where(F.length("payload") >= revisit_bytes).groupBy("sha1")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                .where("pages > 1 and first is not null").select("sha1", "first"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    access = arrow_files(spark, [folder])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = access.locate(folder)
        filesystem.create_dir(base, recursive=True)
        name, out, records = "", None, 0
        for batch in batches:
            for page_id, url, body, first in zip(*(batch[i] for i in range(4))):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                record = record_bytes(page_id.as_py(), url.as_py(), body.as_py(), first.as_py())
                packer = zlib.compressobj(4, wbits=31)
                out.write(packer.compress(record) + packer.flush())
                records += 1
                if out.tell() > FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})

    listing = scratch_folder(spark, "warc-files")
    (rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", refers.alias("refers_to"))
     .mapInArrow(run, "path string, records long").write.parquet(listing))
    return spark.read.parquet(listing)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the WARC files in the column ``path``, one row each.

    payload is null for revisits; payload_bytes and payload_digest are those of the full payload
    for both kinds. intact tells whether all digests match what was read.
    """
    def rows(stream: BinaryIO) -> Iterator[dict]:
        for head, block in read_records(stream):
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = head["warc-type"] == "revisit"
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            intact = head["warc-block-digest"] == f"sha1:{_digest(block)}"
            yield {"page_id": _page_id(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                   "record_type": head["warc-type"], "refers_to": _page_id(head.get("warc-refers-to")),
                   "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest,
                   "payload": None if revisit else payload,
                   "intact": intact and (revisit or digest == _digest(payload))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary()),
                            ("intact", pa.bool_())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                filesystem, inner = access.locate(path)
                with filesystem.open_input_stream(inner, compression=None) as stream:
                    held, size = [], 0
                    for row in rows(stream):
                        held.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    # One row per bucket, however many files there are.
    buckets = files.select(F.regexp_extract("path", "^s3a://[^/]+", 0)).distinct().collect()
    access = arrow_files(files.sparkSession, [b[0] for b in buckets])
    count = files.count()
    return files.select("path").repartition(max(1, min(count, 10_000))).mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files in the shared scratch folder and report what they hold."""
    files = write_archives(load_table(spark, tables_dir, "pages"), scratch_folder(spark, "warc"))
    return read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                       "refers_to", "intact")
