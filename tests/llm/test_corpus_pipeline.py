"""The stages that choose documents, on made-up rows."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string"


def _words(count, seed):
    return [f"w{n}" for n in random.Random(seed).choices(range(5000), k=count)]


def test_texts_go_on_if_no_document_names_its_language(spark):
    rows = [(1, "the cat", None), (2, "12 ?!", None), (3, None, None), (None, "\u00e9t\u00e9", None), (5, "", None)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(map(tuple, found.collect()), key=str) == [rows[0], rows[3]]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copy, other, third = (" ".join(_words(60, seed)) for seed in (1, 2, 3))
    rows = [(None, copy, "a"), (7, copy, "b"), (4, copy, "c"), (4, copy, "c"), (None, other, "d"), (None, other, "d"),
            (4, third, "e"), (None, None, "f"), (None, "", "g")]
    found = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [rows[2], rows[4], rows[6], rows[7], rows[8]], key=str)


def test_benchmark_text_is_dropped_row_by_row(spark, workdir):
    item, clean = " ".join(_words(30, 4)), " ".join(_words(60, 5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(None, f"{clean} {item}", "a"), (1, item, "b"), (1, clean, "c"), (None, clean, "d"), (2, None, "e")]
    found = corpus_pipeline.drop_benchmark_text(spark, spark.createDataFrame(rows, DOCS), workdir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows[2:], key=str)
