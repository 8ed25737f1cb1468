"""Licence notices in texts, by the Dice coefficient over word bigrams.

Every run of words in a text is a possible notice, wherever its lines, sentences and paragraphs
end. Its Dice coefficient with a template is twice the number of bigrams they share, repeats
counted, over the number they have together. A run that reaches the coefficient d has at most
(2 - d) / d times as many bigrams as the template, and the best one starts and ends with a shared
bigram. So only runs between shared bigrams that lie close together are compared, on hashes.

Licences differ in a word or a number, which hardly changes the coefficient of a notice that names
one. Such a notice therefore also has to hold every word of the name and its version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm import words
from haulage.llm.arrow_batches import in_small_batches
from haulage.llm.license_texts import OPTIONAL, names_in_notices, templates
from haulage.tables import load_table

SIMILARITY = 0.8

#: The words that ``words.ALPHANUMERIC`` finds.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_MATCH = pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("passage", pa.string())])
_CELLS = 1 << 20


class Notice(NamedTuple):
    """Words ``start`` to ``stop`` of a text, which share so many bigrams with a template."""

    text: int
    similarity: float
    shared: int
    start: int
    stop: int
    license: str


def _apart(notices: list[Notice]) -> Iterator[Notice]:
    """The most similar of one template's notices in a text, and those that do not overlap it."""
    low = min(n.start for n in notices)
    taken = bytearray(max(n.stop for n in notices) - low)
    for n in sorted(notices, key=lambda n: (-n.similarity, -n.shared, n.start)):
        own = slice(n.start - low, n.stop - low)
        if not any(taken[own]):
            taken[own] = b"\1" * (n.stop - n.start)
            yield n


class Templates:
    """Licence templates, looked up by the bigrams that a text shares with them."""

    def __init__(self, texts: list[tuple[str, str]], similarity: float):
        self.similarity = similarity
        found = words.hash_words(pa.array([text for _, text in texts]), words.ALPHANUMERIC)
        pairs = [words.shingles(found.hashes[a:b], 2) for a, b in zip(found.first, found.first[1:])]
        self._known = np.unique(np.concatenate(pairs))
        self._templates = [(name, p.size, np.bincount(np.searchsorted(self._known, p), minlength=self._known.size))
                           for (name, _), p in zip(texts, pairs) if p.size]
        names = names_in_notices()
        needed = [" ".join(w for w in _WORD.findall(names.get(text, ("", ""))[1]) if w.lower() not in OPTIONAL)
                  for _, text in texts]
        hashed = words.hash_words(pa.array(needed, pa.string()), words.ALPHANUMERIC)
        self._needed = [set(hashed.hashes[a:b].tolist())
                        for a, b, p in zip(hashed.first, hashed.first[1:], pairs) if p.size]
        self._seen = np.zeros(1 << 16, bool)
        self._seen[self._known & np.uint64(0xFFFF)] = True

    def _notices(self, name: str, size: int, counts: np.ndarray, at: np.ndarray, place: np.ndarray,
                 owner: np.ndarray) -> Iterator[Notice]:
        """For every shared bigram, the most similar run that starts there, if similar enough."""
        ratio = self.similarity / (2 - self.similarity)
        least, longest = int(np.ceil(size * ratio - 1e-9)), int(size / ratio + 1e-9)
        own = np.flatnonzero(counts[place])
        if own.size < least:
            return
        place, owner = place[own], owner[own]
        at = at[own] + owner * longest  # no run reaches into the next text
        starts = np.flatnonzero(at[least - 1:] - at[: at.size - least + 1] < longest)
        if not starts.size:
            return
        #: A bigram counts if the run holds it no more often than the template up to there.
        order = np.argsort(place, kind="stable")
        back = np.arange(order.size) - counts[place[order]]
        repeated = (back >= 0) & (place[order[back]] == place[order])
        earlier = np.full(order.size, -1)
        earlier[order[repeated]] = order[back[repeated]]
        stops = np.searchsorted(at, at[starts] + longest)
        width = int((stops - starts).max())
        for i in range(0, starts.size, max(1, _CELLS // width)):
            start, stop = (x[i: i + max(1, _CELLS // width), None] for x in (starts, stops))
            hit = start + np.arange(width)
            inside = hit < stop
            hit = np.minimum(hit, at.size - 1)
            shared = np.cumsum(inside & (earlier[hit] < start), axis=1)
            dice = np.where(inside, 2 * shared / (at[hit] - at[start] + 1 + size), 0)
            best = dice.argmax(axis=1)
            for row in np.flatnonzero(dice.max(axis=1) >= self.similarity):
                first, last = start[row, 0], hit[row, best[row]]
                text = int(owner[first])
                yield Notice(text, float(dice[row, best[row]]), int(shared[row, best[row]]),
                             int(at[first]) - text * longest, int(at[last]) - text * longest + 2, name)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """The best passage for every licence found in each text.

        Where notices of several licences cover the same words, the one that shares the most
        bigrams counts; the first by name if tied.
        """
        found = words.hash_words(texts, words.ALPHANUMERIC)
        pairs = words.shingles(found.hashes, 2)
        at = np.flatnonzero(self._seen[pairs & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self._known, pairs[at]), self._known.size - 1)
        owner = np.searchsorted(found.first, at, side="right") - 1
        same = (self._known[place] == pairs[at]) & (at + 1 < found.first[owner + 1])
        at, place, owner = at[same], place[same], owner[same]

        def named(template: tuple, needed: set[int]) -> Iterator[Notice]:
            for n in self._notices(*template, at, place, owner):
                if needed <= set(found.hashes[n.start: n.stop].tolist()):
                    yield n

        notices = [n for template, needed in zip(self._templates, self._needed)
                   for _, own in groupby(named(template, needed), lambda n: n.text)
                   for n in _apart(list(own))]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, own in groupby(sorted(notices, key=lambda n: n.text), lambda n: n.text):
            out[i] = self._chosen(texts[i].as_py(), int(found.first[i]), list(own))
        return out

    def _chosen(self, text: str, first: int, notices: list[Notice]) -> list[dict]:
        names = sorted({n.license for n in notices})
        low = min(n.start for n in notices)
        holder = np.full(max(n.stop for n in notices) - low, -1)
        best: dict[str, Notice] = {}
        for n in sorted(notices, key=lambda n: (-n.shared, -n.similarity, n.license, n.start)):
            code, own = names.index(n.license), holder[n.start - low: n.stop - low]
            if 2 * ((own >= 0) & (own != code)).sum() > own.size:
                continue
            own[own < 0] = code
            if n.license not in best or n.similarity > best[n.license].similarity:
                best[n.license] = n
        spans = [m.span() for m in _WORD.finditer(text)]
        return [{"license": n.license, "similarity": n.similarity,
                 "passage": text[spans[n.start - first][0]: spans[n.stop - first - 1][1]]}
                for n in sorted(best.values(), key=lambda n: (-n.similarity, n.license))]


def license_matches(docs: DataFrame, texts: list[tuple[str, str]] | None = None,
                    similarity: float = SIMILARITY) -> DataFrame:
    """The licences named or quoted in the texts of ``docs`` (doc_id, text).

    Returns doc_id and matches: licence, similarity and passage, the most similar first. Texts
    without a licence, null and empty ones have no matches; each row of a repeated id gets its
    own; other columns are ignored. ``texts`` are (licence, template text) pairs.
    """
    chosen = texts or templates()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(chosen, similarity)
        for batch in batches:
            for part in words.slices(batch, "text", 1 << 20):
                yield pa.record_batch({"doc_id": part["doc_id"],
                                       "matches": pa.array(known.matches(part["text"]), pa.list_(_MATCH))})

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, matches array<struct<license: string, similarity: double, passage: string>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences found in every document, with the similarity of the best match."""
    found = license_matches(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.size("matches").cast("long").alias("n_licenses"),
                        F.col("matches.license").alias("licenses"),
                        F.expr("get(matches, 0).similarity").alias("similarity"),
                        F.expr("get(matches, 0).passage").alias("passage"))
