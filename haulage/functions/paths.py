"""Column expressions over object keys and request paths.

An object is named by (bucket, key). A request path names the same object either as
``s3a://<bucket>/<key>`` or as the local mount ``/data/<bucket>/<key>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segments(key: Column | str) -> Column:
    return F.split(_c(key), "/")


def nth_segment(key: Column | str, n: int) -> Column:
    """The n-th '/'-separated segment (0-based), null when the key has fewer."""
    return F.get(segments(key), n)


def last_segment(key: Column | str) -> Column:
    return F.substring_index(_c(key), "/", -1)


def has_hidden_segment(key: Column | str) -> Column:
    """True when some segment starts with '_' or '.': Spark and Hadoop skip such names."""
    return F.exists(segments(key), lambda s: s.startswith("_") | s.startswith("."))


def parent_prefix(key: Column | str) -> Column:
    """The key up to and excluding its last '/', or '' for a key at the bucket root."""
    k = _c(key)
    return F.when(F.instr(k, "/") > 0,
                  F.substring(k, F.lit(1), F.length(k) - F.length(last_segment(k)) - 1)
                  ).otherwise(F.lit(""))


def drop_final_slash(path: Column | str) -> Column:
    p = _c(path)
    return F.when(p.endswith("/"), F.substring(p, F.lit(1), F.length(p) - 1)).otherwise(p)


def drop_glob_segment(path: Column | str) -> Column:
    """Remove a last segment that holds '*' (a glob over a folder's files)."""
    p = _c(path)
    last = last_segment(p)
    return F.when(F.instr(last, "*") > 0,
                  F.substring(p, F.lit(1), F.length(p) - F.length(last) - 1)).otherwise(p)


def store_bucket_key(path: Column | str) -> Column:
    """struct(bucket, key) for 's3a://b/k' or '/data/b/k'; null fields for other paths."""
    p = _c(path)
    rest = (F.when(p.startswith("s3a://"), F.substr(p, F.lit(7)))
            .when(p.startswith("/data/"), F.substr(p, F.lit(7))))
    bucket = F.substring_index(rest, "/", 1)
    key = F.when(F.instr(rest, "/") > 0, F.substr(rest, F.instr(rest, "/") + 1)) \
        .otherwise(F.when(rest.isNotNull(), F.lit("")))
    return F.struct(bucket.alias("bucket"), key.alias("key"))


def location(path: Column | str) -> Column:
    """A canonical location text: 'b/k' for store and mount paths, other paths unchanged."""
    p = _c(path)
    bk = store_bucket_key(p)
    return (F.when(bk["bucket"].isNull(), p)
            .when(bk["key"] == "", bk["bucket"])
            .otherwise(F.concat(bk["bucket"], F.lit("/"), bk["key"])))
