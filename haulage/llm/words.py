"""Word and shingle hashes of whole texts, computed on the UTF-8 bytes of an Arrow column.

A word is a maximal run of word bytes. Every text's words get 64-bit hashes without a Python
string per word; texts are read in pieces of bounded size, cut between words, so memory
follows the longest word, not the longest text (beyond eight bytes per word).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but white space belongs to a word.
NON_SPACE = ~ASCII_SPACE
#: ASCII digits and letters and every non-ASCII character belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Word hashes of several texts, one after another; text i owns first[i]:first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverse = _powers(max(PIECE_BYTES, 1 << int(data.size - 1).bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hashes of every text's words after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    if data.size == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    opens = np.zeros(data.size + 1, bool)
    opens[offsets] = True
    hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
    done = 0
    while done < data.size:
        end = min(done + PIECE_BYTES, data.size)
        while True:
            low = _LOWER[data[done:end]]
            inside = word_bytes[low]
            if end == data.size or opens[end] or not inside[-1]:
                break
            gaps = np.flatnonzero(~inside | opens[done:end])
            if gaps.size and gaps[-1] > 0:
                end = done + int(gaps[-1])
                low, inside = low[: end - done], inside[: end - done]
                break
            end = min(end + (end - done), data.size)
        fresh = opens[done:end]
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:] & ~fresh[1:], [False]))
        starts = np.flatnonzero(inside & (fresh | ~before))
        ends = np.flatnonzero(inside & ~after) + 1
        hashes.append(_hash_spans(low, starts, ends))
        owner = np.searchsorted(offsets, starts + done, side="right")
        counts += np.bincount(owner, minlength=len(texts) + 1)[: len(texts) + 1]
        done = end
    return Words(np.concatenate(hashes), np.cumsum(counts))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every k consecutive words (none if there are fewer)."""
    n = words.size - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for j in range(1, k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[j: j + n]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes at most."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
