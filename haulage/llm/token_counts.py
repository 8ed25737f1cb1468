"""Token counts by finite-state transducers compiled from a byte-level BPE vocabulary.

Byte-pair encoding is regular. The encoding of a prefix ends in one token, and that token is
the only one that fits the prefix before it: two tokens fit if the pair encodes to itself. So
a state holds the bytes that may still become part of a longer token, with the last token and
the token count at each of their positions. Reading a byte moves to the next state and emits
the tokens that no later byte can change. States and transitions are compiled when a text
first needs them, as lazily built regular-expression automata are.

The pattern that cuts text into pieces before BPE always cuts before white space that follows
something else. A text is therefore read in chunks that start there: such a chunk maps every
state before it to the same state after it and adds a fixed number of tokens. The composition
of these maps, a scan in general, is a plain sum, and equal chunks share one map.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.arrow_batches import in_small_batches
from haulage.llm.recent_values import RecentValues
from haulage.tables import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

#: Unicode white space, spelled out since regular-expression libraries disagree on \\s.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The published split pattern of byte-level BPE vocabularies.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")
_CHUNKS = re.compile(r"[ \n\r\t]*[^ \n\r\t]+|[ \n\r\t]+")
_RARE_SPACE = re.compile(r"[\x0b\x0c\x85\xa0  -     　]")
#: Transitions kept at a time in each task.
_MOVES = 500_000


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceTransducer:
    """Counts the BPE tokens of one piece of text, reading each byte once."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        letters = byte_of_letter()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self._token = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()
                       if all(c in letters for c in t)}
        self._bytes = {i: t for t, i in self._token.items()}
        self._rank = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                      for rank, (a, b) in enumerate(pairs)}
        #: Every beginning of a token, with the token that ends there, or -1.
        self._begun = {t[:n]: -1 for t in self._token for n in range(1, len(t))} | self._token
        self._parts = {whole: (rank, *pair) for pair, (rank, whole) in self._rank.items()}
        self._sides: dict[tuple[int, int], list[tuple[int, float]] | None] = {}
        self._restart()

    def _restart(self, kept: tuple = ((b"", -1, 0),)) -> int:
        """Forget all states but the first and ``kept``; returns the number of ``kept``."""
        #: A state: for each position from which a token may still grow, the bytes since, the
        #: last token before it and the tokens so far; the end of the text comes last.
        self._states = [((b"", -1, 0),)]
        self._number = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, int]] = {}
        if kept not in self._number:
            self._number[kept] = len(self._states)
            self._states.append(kept)
        return self._number[kept]

    def _encode(self, text: bytes) -> list[int]:
        tokens = [self._token[text[i: i + 1]] for i in range(len(text))]
        while len(tokens) > 1:
            best = min(((self._rank[p], i) for i, p in enumerate(zip(tokens, tokens[1:]))
                        if p in self._rank), default=None)
            if best is None:
                break
            (_, merged), i = best
            tokens[i: i + 2] = [merged]
        return tokens

    def _side(self, token: int, child: int) -> list[tuple[int, float]] | None:
        """The tokens that stand at one end of ``token`` while it is merged, from one byte on,
        each with the rank of the merge that ends it; child 2 is the right end, 1 the left one.
        None if the token's bytes encode to something else."""
        if (token, child) not in self._sides:
            chain: list[tuple[int, float]] | None = None
            if self._encode(self._bytes[token]) == [token]:
                chain, part, until = [], token, float("inf")
                while True:
                    chain.append((part, until))
                    if part not in self._parts:
                        break
                    until, part = self._parts[part][0], self._parts[part][child]
                chain.reverse()
            self._sides[token, child] = chain
        return self._sides[token, child]

    def _fits(self, last: int, token: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens."""
        right = self._side(token, 1)
        if last < 0 or right is None:
            return right is not None
        left = self._side(last, 2)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            merge = self._rank.get((x, y))
            # Of equal merges the leftmost comes first.
            if merge is not None and merge[0] < x_until and merge[0] <= y_until:
                return False
            if x_until == y_until == float("inf"):
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        step, open_, end = bytes((byte,)), [], None
        for text, last, count in self._states[state]:
            text += step
            token = self._begun.get(text)
            if token is not None:
                open_.append((text, last, count))
                if end is None and token >= 0 and self._fits(last, token):
                    end = b"", token, count + 1
        open_.append(end)
        emitted = open_[0][2]
        key = tuple([(text, last, count - emitted) for text, last, count in open_])
        number = self._number.setdefault(key, len(self._states))
        if number == len(self._states):
            self._states.append(key)
        move = self._moves[state << 8 | byte] = number, emitted
        return move

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self._moves
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                if len(moves) > _MOVES:
                    state = self._restart(self._states[state])
                    moves = self._moves
                move = self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total + self._states[state][-1][2]


class ChunkCounts(RecentValues):
    """Token counts of chunks, worked out when first asked for."""

    GENERATION = 150_000

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._piece = PieceTransducer(spec["model"]["vocab"], spec["model"]["merges"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def work_out(self, text: str) -> int:
        if text[:1] == " " and text[1:].isalpha():
            return self._piece.count(text.encode())
        if not self._special.search(text):
            return sum([self._piece.count(piece.encode()) for piece in _PIECES.findall(text)])
        return len(self._special.findall(text)) + sum(
            self._piece.count(piece.encode())
            for part in self._special.split(text) for piece in _PIECES.findall(part))

    def of_text(self, text: str) -> int:
        if _RARE_SPACE.search(text):
            return self.work_out(text)
        return sum(map(self.__getitem__, _CHUNKS.findall(text)))


@lru_cache(maxsize=1)
def chunk_counts(path: str) -> ChunkCounts:
    """One transducer for all tasks of a worker process."""
    return ChunkCounts(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text of ``docs`` (doc_id, text).

    ``tokenizer_path`` names a byte-level BPE tokenizer file that every executor can read. The
    counts are those of its library without begin or end tokens; an added token's string inside
    a text counts as that one token. Null and empty texts have no tokens; ids may be null or
    repeat, and each row gets its own result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = chunk_counts(tokenizer_path)
        for batch in batches:
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                "n_tokens": pa.array([counts.of_text(t.as_py() or "") for t in batch["text"]],
                                     pa.int64())})

    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds the limit of 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return (count_tokens(load_table(spark, tables_dir, "documents"), path)
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
