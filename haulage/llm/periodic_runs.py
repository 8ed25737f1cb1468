"""Periodic runs of words: stretches that repeat a shorter stretch three times or more.

Every run is made of copies of its Lyndon root, the root's smallest rotation, under an order of
the words or its reverse. The first phase of Baier's suffix sorter groups all positions by the
longest Lyndon word that starts there. A root repeats where the position one root further on is in
the same group; comparing the text with itself one period on then extends the roots to the run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm import words
from haulage.llm.arrow_batches import in_small_batches

#: A run repeats its period at least so many times and has at least so many words.
TIMES = 3
SHORTEST = 24
#: Every word of a run is inside a stretch of so many words that the text holds twice.
GRAM_WORDS = 8

_RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the length of the longest Lyndon word that starts there, and a number
    that positions share exactly if these words are equal.

    ``letters`` are numbers. Groups are settled from the greatest word to the smallest. Each
    position of a settled group lengthens the word of the nearest unsettled position before it.
    Positions of one group whose words grow by the same number of copies move into a new group
    just above the one they leave.
    """
    size = letters.size
    _, first = np.unique(letters, return_inverse=True)
    order = np.argsort(first, kind="stable")
    members = [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(first[order])) + 1)]
    group = array("q", first.astype(np.int64).tobytes())
    length, before = array("q", [1]) * size, array("q", [-1]) * size
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    settled = bytearray(size)
    top = len(members) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        members[top] = None
        for i in own:
            settled[i] = 1
        grown: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and settled[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, copies in grown.items():
            length[j] += copies * length[own[0]]
            moved.setdefault((group[j], copies), []).append(j)
        last = -1
        for old, copies in sorted(moved):
            # More copies make a greater word.
            under = len(members) - 1 if old == last else old
            new, over, last = len(members), above[under], old
            members.append(moved[old, copies])
            below.append(under)
            above.append(over)
            above[under] = below[over] = new
            for j in members[new]:
                group[j] = new
        top = below[top]
    return np.array(length), np.array(group)


def _extension(letters: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words in a row, from ``at`` on in the direction of ``step``, equal those one period later."""
    left = letters.size - period - at if step > 0 else at + 1
    same, block = 0, 64
    while same < left:
        room = min(block, left - same)
        low = at + same if step > 0 else at + 1 - same - room
        differ = letters[low: low + room] != letters[low + period: low + period + room]
        if differ.any():
            return same + int((differ if step > 0 else differ[::-1]).argmax())
        same, block = same + room, 2 * block
    return same


def _roots(letters: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of each Lyndon word that a copy follows and none precedes, in either order."""
    for side in (letters, -letters):
        length, group = lyndon_groups(side)
        at = np.arange(length.size)
        after = at + length
        again = after < at.size
        again[again] = group[after[again]] == group[again]
        preceded = np.zeros(at.size, bool)
        preceded[after[again]] = True
        for i in np.flatnonzero(again & ~preceded).tolist():
            yield i, int(length[i])


def find_runs(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``letters`` with ``TIMES`` periods and ``SHORTEST``
    letters or more, by start and then period."""
    if letters.size < SHORTEST:
        return []
    grams = words.shingles(words.mix(letters.astype(np.uint64)), GRAM_WORDS)
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not starts.size:
        return []
    # Stretches of overlapping or adjoining repeated grams; no run reaches beyond one.
    gaps = np.flatnonzero(np.diff(starts) > GRAM_WORDS)
    found = set()
    for low, high in zip(starts[np.append(0, gaps + 1)].tolist(), starts[np.append(gaps, -1)].tolist()):
        part = letters[low: high + GRAM_WORDS]
        if part.size < SHORTEST:
            continue
        for at, period in _roots(part):
            back = _extension(part, at - 1, period, -1)
            length = back + period + _extension(part, at, period, 1)
            if length >= max(SHORTEST, TIMES * period):
                found.add((low + at - back, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text", 2 << 20):
            numbers: dict[bytes, int] = {}
            sizes, runs, texts = [], [], []
            for text in part["text"]:
                # Bytes split at ASCII white space only.
                own = (text.as_py() or "").encode().split()
                letters = np.fromiter((numbers.setdefault(w, len(numbers)) for w in own), np.int64, len(own))
                found = find_runs(letters)
                if found:
                    keep = np.ones(len(own), bool)
                    for start, length, period in found:
                        keep[start + period: start + length] = False
                    own = [own[i] for i in np.flatnonzero(keep).tolist()]
                sizes.append(letters.size)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(own).decode())
            yield pa.record_batch({"doc_id": part["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                                   "runs": pa.array(runs, pa.list_(_RUN)), "text": pa.array(texts, pa.string())})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of the texts of ``docs`` (doc_id, text) and keep one period of each.

    Words are separated by ASCII white space. A run is a stretch of words, as long as it can be, in
    which words one period apart are equal; it counts from three periods and 24 words on. Returns
    doc_id, n_words, runs (start, length and period in words, by start and then period) and text:
    the words that are not in a repeat, joined by single spaces.

    Null and empty texts have no words and no runs. Each row of a repeated id is read on its own,
    rows without an id keep a null one, other columns are ignored, and an empty table gives no rows.
    """
    return (in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_collapse, f"doc_id long, n_words long, runs {_RUNS}, text string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often for its period, and digests
    of all runs and of the collapsed text."""
    # Fractions are compared by products, so that equal ones tie exactly; the first of them stays.
    most = F.expr("""
        aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), runs[0],
          (best, run) -> if(run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))")
    return (collapse_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    F.when(F.size("runs") > 0, most).alias("most"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
