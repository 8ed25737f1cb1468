"""Jobs without one fixed answer: sampling bounds, approximation bounds and held-out
accuracy, over the landing-zone tables."""

import math

import duckdb

from haulage.plans import catalog, format_inference, lines, listing
from tests.conftest import tables_dir


def test_sample_lines_law(spark):
    d = tables_dir()
    table = spark.read.parquet(f"{d}/file_lines.parquet")
    n = table.count()
    a, b = lines.sample_lines(spark, d), lines.sample_lines(spark, d)
    k, p = a.count(), 0.01
    assert abs(k - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(table).count() == 0


def test_approx_distinct_within_five_percent(spark):
    d = tables_dir()
    got = {r.genre_s: (r.distinct_ids, r.rows)
           for r in catalog.approx_distinct_ids_per_genre(spark, d).collect()}
    exact = duckdb.sql(f"SELECT genre_s, count(DISTINCT id), count(*) FROM "
                       f"'{d}/catalog_records.parquet' GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for genre, distinct, rows in exact:
        est, n = got[genre]
        assert n == rows and abs(est - distinct) <= 0.05 * distinct


def test_size_quantiles_within_rank_band(spark):
    d = tables_dir()
    got = {r.bucket_name: r for r in listing.approx_size_quantiles(spark, d).collect()}
    rows = duckdb.sql(f"""
        SELECT bucket_name, list(size_bytes ORDER BY size_bytes) FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                         ORDER BY modified_at DESC, object_id DESC) rn
                         FROM '{d}/objects.parquet') WHERE rn = 1 AND size_bytes > 0)
        GROUP BY 1""").fetchall()
    for bucket, sizes in rows:
        n = len(sizes)
        assert got[bucket].objects == n
        for q, value in ((0.25, got[bucket].p25), (0.5, got[bucket].p50),
                         (0.75, got[bucket].p75), (0.99, got[bucket].p99)):
            lo, hi = max(math.floor(n * (q - 0.01)), 1), max(math.ceil(n * (q + 0.01)), 1)
            assert any(lo <= i + 1 <= hi for i, s in enumerate(sizes) if s == value), (bucket, q)


def test_format_inference_held_out_accuracy(spark):
    rows = format_inference.infer_format_from_content(spark, tables_dir()).collect()
    assert rows and all(r.held_out_accuracy >= 0.9 for r in rows)
    assert {r.format for r in rows} <= {
        *format_inference.FORMAT_BY_EXTENSION.values(), "custom", "unknown"}
    assert all(r.extension not in format_inference.FORMAT_BY_EXTENSION for r in rows)
    assert all(0 < r.probability <= 1 for r in rows)
