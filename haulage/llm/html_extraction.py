"""The main text of web pages, chosen block by block with a recurrent labeller."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import words
from haulage.llm.arrow_batches import in_small_batches
from haulage.llm.block_labeller import BlockLabeller, train
from haulage.llm.html_blocks import blocks
from haulage.llm.page_layouts import Layouts
from haulage.tables import load_table

#: The labeller practises on so many composed pages, with the words of so many real ones.
PRACTICE_PAGES = 1200
SAMPLE_PAGES = 100


def fit_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Train a block labeller. Its practice pages take their words from ``sample_pages`` whole pages
    of ``pages`` (page_id, html), drawn by their hash; their layouts and labels are known by construction."""
    sample = (pages.where("html is not null").orderBy(F.xxhash64("html", "page_id")).limit(sample_pages)
              .select("html").toArrow()["html"].to_pylist())
    vocabulary = {w for page in sample for block in blocks(page) for w in block.text.split()}
    layouts = Layouts(sorted(vocabulary))
    return train([layouts.page() for _ in range(PRACTICE_PAGES)])


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The article of every page of ``pages`` (page_id, url, html), without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments.

    Returns page_id, url and text: the chosen blocks in page order, one per line, each with
    decoded character references and single spaces. Null, empty and text-free pages have an
    empty text; each row of a repeated id is read on its own; other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "html", 4 << 20):
                found = [blocks(page.as_py() or "") for page in part["html"]]
                texts = ["\n".join(b.text for b, keep in zip(page, chosen) if keep)
                         for page, chosen in zip(found, sent.value.label(found))]
                yield pa.record_batch({"page_id": part["page_id"], "url": part["url"],
                                       "text": pa.array(texts, pa.string())})

    return (in_small_batches(pages).select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = load_table(spark, tables_dir, "pages")
    return extract_text(pages, fit_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))
