"""Corpus operators on small made-up rows, against brute force or an exact round trip."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from haulage.llm import chat_examples, packing, token_counts
from haulage.llm.components import connected_components
from haulage.llm.decontamination import benchmark_spans
from haulage.llm.license_scan import license_matches
from haulage.llm.license_texts import templates
from haulage.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, hits string, score double"


def _words(count, seed):
    return [f"w{n}" for n in random.Random(seed).choices(range(5000), k=count)]


def _docs(spark, texts):
    """Rows with extra columns whose names clash with those that operators make."""
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_brute_force(spark, percent):
    base = _words(120, 1)
    texts = [" ".join(base), " ".join(base), None, "", "  ", "one two", "one two", "ONE two", "one three",
             " ".join(_words(30_000, 2))]
    for n in range(25):  # a chain of edits, and copies with a few changed words
        changed = list(base)
        for k in range(n % 5 + 1):
            changed[(7 * n + 31 * k) % 120] = f"x{n}"
        texts.append(" ".join(changed))
    texts += [" ".join(_words(60, n)) for n in range(20, 40)]
    draw, hub = random.Random(3), _words(146, 3)
    for n in range(60):  # a large group around one text, most of it too far from every other copy
        changed = list(hub)
        for _ in range(n % 6):
            changed[draw.randrange(146)] = f"y{draw.randrange(3)}"
        texts.append(" ".join(changed))
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
        k = min(5, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), percent).collect()}
    assert [found[i].component_id for i in range(len(texts))] == label
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].kept for i in range(len(texts))] == [i == c for i, c in enumerate(label)]


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (2, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(rows).collect()), key=str)
    assert found == [(2, 0, 2, True), (4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == (
        {(i, 0) for i in range(21)} | {(n, 100) for n in range(100, 130)})


def test_benchmark_spans_equal_brute_force(spark):
    item = _words(40, 3)
    items = [(1, " ".join(item)), (2, "Short, item"), (3, None), (4, ""), (None, " ".join(_words(20, 4))),
             (5, " ".join(item)), (6, "zz " * 12)]
    noise = _words(400, 5)
    texts = [" ".join(noise), None, "", " ".join(noise[:50] + item[10:20] + noise[50:]),
             " ".join(noise[:5] + item[10:19] + noise[5:]), " ".join(item).upper(), "a short item! Short item",
             "zz " * 30, " ".join(noise * 40 + item[3:30])]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    spans = {}
    for name, text in items:
        words = word.findall((text or "").lower()) if name is not None else []
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            spans.setdefault(tuple(words[i:i + size]), set()).add(str(name))
    found = {r.doc_id: r for r in benchmark_spans(
        _docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, names = word.findall((text or "").lower()), set(), set()
        for size in {len(s) for s in spans}:
            for at in range(len(words) - size + 1):
                if own := spans.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    names |= own
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))
        assert {w for r in found[i].hits for w in range(r.start, r.stop)} == hit


def _odd_texts():
    pick, parts = random.Random(8), [
        "the", "And", "ing", " ", "  ", "\n", "\r\n\t", "<|endoftext|>", "I'll", "don't", "1234", "..", "é", "é",
        "http://", "\xa0", "\x1c", "\x85", "中文", "　", "😀", "İΣς", "|", " a", "thhaerti"]
    return ["", " ", None, "word " * 3000, "x" * 5000] + [
        "".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(600)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    texts, library = _odd_texts(), Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.count_tokens(_docs(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
        assert found[i].n_bytes == len((text or "").encode())


@pytest.mark.parametrize("longest", [2048, 16])
def test_packed_pieces_hold_every_token_once(spark, longest):
    path = packing.default_tokenizer()
    texts, library = _odd_texts(), Tokenizer.from_file(path)
    rows = packing.pack_documents(_docs(spark, texts), path, longest).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= longest for r in rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_chat_examples_train_each_reply_once(spark):
    # Made-up turns, some with strings that look like the template's own marks.
    marks = ["</s>", "[/ROLE]", "[ROLE]user[/ROLE]", "<\\/s>", "[\\\\INST]", "<s>[INST] ok [/INST]", "plain", "", None]
    turns = [(1, n, "assistant" if n % 2 else "user", m) for n, m in enumerate(marks)]
    turns += [(2, 0, "assistant", "hi"), (3, 0, None, "x"), (None, None, "[/ROLE]", None), (2, 0, "assistant", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_examples.chat_examples(table).collect()
    assert sum(r.loss_start is not None for r in examples) == sum(r == "assistant" for _, _, r, _ in turns)
    found = {r.conv_id: r for r in chat_examples.conversation_digests(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), digest(loss))


def test_licenses_are_found_in_sentences_and_paragraphs(spark):
    texts = ["Words here.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 4.0. " + "the end " * 500,
             "under the tree, the license of birds", None, "", "Licensed under the Apache License, Version 2.0",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
             "is hereby granted, provided that the above copyright notice and this permission notice appear in "
             "all copies."]
    found = {r.doc_id: [m.license for m in r.matches] for r in license_matches(_docs(spark, texts)).collect()}
    assert [found[i] for i in range(7)] == [["MIT"], ["CC-BY-NC-4.0"], [], [], [], ["Apache-2.0"], ["ISC"]]


def test_licenses_are_found_inside_longer_passages(spark):
    header = """/*
 * Copyright (C) 2020 Somebody
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */"""
    own = dict(templates())  # the last text of each licence, its longest for BSD
    texts = {"The code was written in 2019 and is released under the MIT License.": ["MIT"],
             "It is released under the MIT License and its fonts are available under CC BY-SA 4.0, both free.":
                 ["CC-BY-SA-4.0", "MIT"],
             header.format(""): ["GPL-3.0"], header.format("Affero "): ["AGPL-3.0"],
             header.format("Lesser "): ["LGPL-3.0"],
             f"Copyright 2020 Somebody\n{own['BSD-2-Clause']}\nint x;": ["BSD-2-Clause"],
             f"Copyright 2020 Somebody\n{own['BSD-3-Clause']}\nint x;": ["BSD-3-Clause"],
             "It is released under the": [], "MIT License": [],
             # Names that differ from a listed one in a word or a number.
             "Licensed under the GNU General Public License v3.": ["GPL-3.0"], "Released under GPLv2, as is.": ["GPL-2.0"],
             "Licensed under CC BY-SA 3.0.": [], "Licensed under the Apache License 1.1.": [],
             "It was released under the MIT Press.": [], "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
             "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"], "SPDX-License-Identifier: Zlib": []}
    found = {r.doc_id: r.matches for r in license_matches(_docs(spark, list(texts)).coalesce(1)).collect()}
    assert [[m.license for m in found[i]] for i in range(len(texts))] == list(texts.values())
    assert found[0][0].passage == "released under the MIT License"


def test_checksum_of_a_piece_is_that_of_its_ids(spark):
    ids = np.array([7, 1], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").selectExpr("crc32(ids) as crc").first()
    assert row.crc == zlib.crc32(ids)


def test_packing_keeps_no_tokens_of_texts_that_are_done():
    batch = pa.record_batch({"doc_id": pa.array(range(200), pa.int64()), "text": ["one two three " * 1000] * 200})
    task = packing._pieces(packing.default_tokenizer(), 2048)

    def length() -> int:
        return sum(sum(out["length"].to_pylist()) for out in task(iter([batch])))

    tokens = length()  # fills the table of known words
    tracemalloc.start()
    assert length() == tokens
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < tokens  # bytes, of which each token takes four
