"""Packing by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of the rest. Every piece is a training sequence
of its own, so no sequence crosses documents and none is padded. Batches are drawn from
buckets of equal length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulage.llm.arrow_batches import give_back_memory, in_small_batches
from haulage.llm.recent_values import RecentValues
from haulage.llm.token_counts import byte_of_letter
from haulage.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1

#: Separators that libraries class differently; texts with them are left to the tokenizer.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_END = b"\xff"


class WordTokens(RecentValues):
    """The token ids of words, as little-endian 32-bit integers, worked out when first needed.

    The tokenizer file drops white space, so a text's ids are those of its words in a row. A new
    word is split by the file's own pattern and its pieces are merged by rank, with a byte that
    no text holds in place of the end-of-word mark. Words that need more than lower-casing, and
    those with added tokens, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self._path, self._whole = path, None
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, mark = byte_of_letter(), spec["model"]["end_of_word_suffix"]
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            body = token.removesuffix(mark)
            ranks[bytes(letters[c] for c in body) + _END * (body != token)] = i
        self._merger = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                         special_tokens={})._core_bpe
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def _library(self, text: str) -> bytes:
        self._whole = self._whole or Tokenizer.from_file(self._path)
        ids = self._whole.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def work_out(self, word: str) -> bytes:
        if "<|" in word or not (word.isascii() or unicodedata.is_normalized("NFC", word)):
            return self._library(word)
        low = word.lower() if word.isascii() else "".join(map(str.lower, word))
        ids: list[int] = []
        for piece in self._pieces.findall(low):
            ids += self._merger.encode_single_piece(piece.encode() + _END)
        return np.array(ids, "<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        if _ODD_SPACE.search(text):
            return self._library(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table for all tasks of a worker process."""
    return WordTokens(path)


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Piece lengths of a document: the longest as often as it fits, then powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in range(longest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _pieces(tokenizer_path: str, sequence_tokens: int):
    """A task that turns (doc_id, text) batches into rows of pieces, longest first within about 2 MB."""
    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        pieces.sort(key=lambda piece: -piece[2])
        doc, start, length, total, ids = zip(*pieces)
        return pa.record_batch({
            "doc_id": pa.array(doc, pa.int64()), "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()), "doc_tokens": pa.array(total, pa.int64()),
            "ids": pa.array(ids, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        tokens = word_tokens(tokenizer_path)
        end, pieces, held = np.array([END_ID], "<u4").tobytes(), [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                # Arrow never lets go of a memoryview that it has read, so pieces are copies.
                ids = tokens.of_text(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, sequence_tokens):
                    pieces.append((doc, start, length, total, ids[4 * start: 4 * (start + length)]))
                    start += length
                    held += 4 * length
                    if held > 2 << 20:
                        yield rows(pieces)
                        pieces, held = [], 0
        if pieces:
            yield rows(pieces)
        give_back_memory()
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of the texts of ``docs`` (doc_id, text), one row per piece.

    Each document is its token ids and then the end id 1. Returns doc_id, start (the piece's
    place in its document), length (a power of two up to ``sequence_tokens``, also a power of
    two), doc_tokens, ids (little-endian 32-bit integers), sequence_id and offset (always 0,
    since a piece fills its sequence). Rows come in runs of equal length, the buckets to draw
    batches from. Null and empty texts are a lone end id; each row of a repeated id is packed
    on its own; other columns are ignored; an empty table gives no rows.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_pieces(tokenizer_path, sequence_tokens),
                        "doc_id long, start long, length long, doc_tokens long, ids binary")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    return (pack_documents(load_table(spark, tables_dir, "documents"), default_tokenizer())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
