"""haulage: read, inspect and move datasets between file systems and S3-compatible stores.

The library is a set of plain functions over Spark DataFrames:

* ``haulage.sources``   -- scans for CSV, JSON (documents and JSON Lines), Parquet, ORC,
  Avro, text and the pipe-delimited custom line format, with file selection by folder,
  glob or single file, and object-store settings.
* ``haulage.operators`` -- sinks with guarded overwrites and backups, the copy job, format
  conversion, compaction, an as-of lookup and the request batch runner.
* ``haulage.functions`` -- column expressions: delimited lines, JSON line checks, paths.
* ``haulage.plans``     -- Spark jobs over a store listing, its text lines, typed records
  and the transfer request and run logs.
* ``haulage.streaming`` -- Structured Streaming jobs over landing folders and feeds.
"""

__version__ = "0.1.0"
