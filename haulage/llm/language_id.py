"""Language identification of whole documents from the languages of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.llm import words
from haulage.llm.arrow_batches import in_small_batches
from haulage.llm.language_model import LanguageField, features, train
from haulage.tables import load_table

#: By default the training sample holds about so many documents of each language, or all if there are
#: fewer, and so many characters of each, from a place chosen by the document's hash.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 1500
UNKNOWN = "und"


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                  sample_characters: int = SAMPLE_CHARACTERS) -> LanguageField:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang): about ``sample_documents`` of each
    language, twice as many in all at most, and ``sample_characters`` of each. Rows without a language
    or a letter teach nothing; without any, the model knows no language."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, sample_documents / n))))
    # Ids can be missing, so the text decides too.
    drawn = F.xxhash64("doc_id", "text")
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"),
                   F.greatest(F.length("text") - sample_characters, F.lit(0)) + 1)
    sample = (usable.where(F.pmod(drawn, F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")])
              .select("lang", drawn.alias("drawn"),
                      F.col("text").substr((start + 1).cast("int"), F.lit(sample_characters)).alias("text"))
              .orderBy("drawn", "lang").limit(2 * sample_documents * len(counts)).toArrow())
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageField, *carried: Column | str) -> DataFrame:
    """The language of every text of ``docs`` (text), read from the whole text.

    Returns document, a struct of the ``carried`` columns, lang_pred and score, the language's mean
    probability over all words. A text that is null, empty or without a letter is ``und`` with
    score 0, as is every text if the model knows no language. Repeated rows each get their own
    result, and carried columns may have any name and value.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = sent.value
        for batch in batches:
            for part in words.slices(batch, "text", 1 << 19):
                found = features(part["text"])
                sizes = np.diff(found.first)
                full = np.flatnonzero(sizes)
                best, score = np.zeros(sizes.size, np.int64), np.zeros(sizes.size)
                if full.size and field.languages:
                    sums = np.add.reduceat(field.marginals(found), found.first[full], axis=0,
                                           dtype=np.float64)
                    best[full] = sums.argmax(axis=1)
                    score[full] = np.minimum(sums.max(axis=1) / sizes[full], 1)
                score[~part["letters"].to_numpy(zero_copy_only=False)] = 0
                yield pa.record_batch({
                    "document": part["document"],
                    "lang_pred": pa.array([field.languages[i] if s else UNKNOWN
                                           for i, s in zip(best, score)], pa.string()),
                    "score": score})

    rows = in_small_batches(docs).select(F.struct(*carried).alias("document"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = T.StructType([rows.schema["document"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out() -> Column:
    """A fifth of the documents, chosen by id, that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that a fifth of them never taught."""
    docs = load_table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs, model, "doc_id", held_out().alias("held_out"))
    return found.select("document.*", "lang_pred", "score")
