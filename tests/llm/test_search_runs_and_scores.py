"""Ranked search, periodic runs and the backoff model on small made-up rows, against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from haulage.llm.periodic_runs import collapse_runs, find_runs, lyndon_groups, run_digests
from haulage.llm.ranked_search import search_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, score double, row string, query_id long"


def _docs(spark, rows):
    """Rows with extra columns whose names clash with those that operators make."""
    return spark.createDataFrame([(i, text, 0.5, None, 3) for i, text in rows], DOCS)


def _texts(count, seed=1):
    draw = random.Random(seed)
    return [" ".join(f"W{min(int(draw.paretovariate(0.6)), 400)}" for _ in range(draw.randrange(1, 90)))
            for _ in range(count)]


ODD_ROWS = [(None, "w1 w2, w3"), (None, None), (7, "w1 w2"), (7, "w1 w2"), (7, "É é w5-w6"), (900, ""), (901, " \n"),
            (902, None), (903, "w3 " * 20_000)]


@pytest.mark.parametrize("k", [50, 3])
def test_ranked_search_equals_scoring_every_document(spark, k):
    rows = list(enumerate(_texts(300))) + ODD_ROWS
    queries = [(1, "w1 W2 w17 w17"), (2, "É w5 w200"), (3, None), (4, "no such"), (None, "w1"), (5, "w9"), (5, "w3")]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in rows]
    counted = [(i, c) for i, c in counted if c]
    texts, length = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    wanted, asked = [], defaultdict(set)
    for i, text in queries:
        asked[i] |= set(term.findall((text or "").translate(LOWER)))
    for query in (1, 2, 3, 4, 5):
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * texts // length
            scores.append((-sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked[query] if c[t]),
                           i is None, i or 0))
        wanted += [(query, rank, None if no_id else i, -score)
                   for rank, (score, no_id, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    found = search_texts(_docs(spark, rows), spark.createDataFrame(queries, "query_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == wanted


def test_longest_lyndon_words():
    draw = random.Random(2)
    for _ in range(400):
        word = [draw.randrange(draw.choice((1, 2, 4))) for _ in range(draw.randrange(1, 14))]
        longest = [max(size for size in range(1, len(word) - i + 1)
                       if all(word[i:i + size] < word[i + k:i + size] for k in range(1, size)))
                   for i in range(len(word))]
        length, group = lyndon_groups(np.array(word))
        assert length.tolist() == longest
        own = [tuple(word[i:i + size]) for i, size in enumerate(longest)]
        assert len(set(zip(own, group.tolist()))) == len(set(own)) == len(set(group.tolist()))


def _all_runs(letters):
    found, covered = [], set()
    for period in range(1, len(letters) // 3 + 1):
        start = 0
        while start + period < len(letters):
            stop = start
            while stop + period < len(letters) and letters[stop] == letters[stop + period]:
                stop += 1
            length = stop - start + period
            # A stretch with a smaller period was found before, as part of the same run.
            smaller = any(s <= start and start + length <= s + n and n >= 2 * p for s, n, p in covered)
            if length >= 2 * period and not smaller:
                covered.add((start, length, period))
                if length >= max(24, 3 * period):
                    found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repetitive(draw):
    letters = []
    for _ in range(draw.randrange(1, 5)):
        part = [draw.randrange(draw.choice((1, 2, 30))) for _ in range(draw.randrange(1, 25))]
        letters += (part * draw.randrange(1, 9))[:draw.randrange(1, 100)]
    return letters


def test_runs_equal_brute_force():
    draw, total = random.Random(3), 0
    for _ in range(600):
        letters = _repetitive(draw)
        runs = _all_runs(letters)
        assert find_runs(np.array(letters)) == runs
        total += len(runs)
    assert total > 300


def test_collapsed_texts(spark):
    draw = random.Random(4)
    texts = [" ".join(f"é{n}" for n in _repetitive(draw)) for _ in range(60)]
    rows = list(enumerate(texts)) + ODD_ROWS + [(904, "A a " * 30), (905, "a b  " * 25)]
    found = {(r.doc_id, r.text): r for r in collapse_runs(_docs(spark, rows)).collect()}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _all_runs(words)
        drop = {i for start, length, period in runs for i in range(start + period, start + length)}
        row = found[doc, " ".join(w for i, w in enumerate(words) if i not in drop)]
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
    digests = {r.doc_id: r for r in run_digests(_docs(spark, [(1, "x y " * 12 + "z " * 36), (2, None)])).collect()}
    assert digests[1][1:6] == (2, 24, 36, 1, 36_000)
    assert digests[2][1:6] == (0, None, None, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 and len(digests[2].runs_sha256) == 64
