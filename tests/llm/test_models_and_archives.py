"""Vector search, web pages, archives and language identification on made-up rows."""

import io
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulage.llm import language_id, token_counts, warc
from haulage.llm.block_labeller import inputs
from haulage.llm.block_labeller import train as train_labeller
from haulage.llm.html_blocks import Block, blocks
from haulage.llm.html_extraction import extract_text
from haulage.llm.language_id import document_languages, fit_languages, identify_languages
from haulage.llm.page_layouts import Layouts
from haulage.llm.vector_search import nearest_vectors
from haulage.tables import load_table
from tests.conftest import tables_dir


def test_nearest_vectors_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(random.standard_normal((300, 16)) * random.uniform(0.1, 5, (300, 1)))}
    vectors |= {i: vectors[5] for i in range(300, 340)}  # ties
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()]
    rows += [(400, None, 1), (420, [0.0] * 16, 1), (440, [float("nan")] * 16, 1), (460, [None] * 16, 1), (480, [], 1),
             (500, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 20 == 0}
    right = 0
    for query, near in found.items():
        scores = {i: float((v * vectors[query]).sum()) for i, v in vectors.items() if i != query}
        right += len({i for i, _ in near} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
        assert all(score == scores[i] for i, score in near) and len(near) == 20
    assert right >= 0.95 * 20 * len(found)


def test_archives_give_back_every_page(spark, workdir):
    pages = [(1, "http://a/é", "<p>é</p>"), (2, "http://b", "same"), (3, None, "same"), (4, "x\r\ny", None),
             (5, "u", ""), (6, "u", "a\r\n\r\nb" * 100_000), (None, "n", "same"), (2, "http://b", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(table, f"{workdir}/warc")).collect()
    assert all(r.intact for r in found)
    assert sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in found) == sorted([
        ("1", "response", None, 9), ("2", "response", None, 4), ("3", "revisit", 2, 4), ("4", "response", None, 0),
        ("5", "revisit", 4, 0), ("6", "response", None, 600_000), ("None", "revisit", 2, 4), ("2", "response", None, 4)])
    assert {bytes(r.payload).decode() for r in found if r.page_id in (1, 6)} == {pages[0][2], pages[5][2]}


def test_damaged_archives_are_noticed():
    # Made-up damage: a cut file, and a record whose length is wrong.
    record = warc.record_bytes(1, "u", b"payload", None)
    with pytest.raises(warc.WarcFormatError):
        list(warc.read_records(io.BytesIO(zlib.compress(record, wbits=31)[:-9])))
    with pytest.raises(warc.WarcFormatError):
        list(warc.read_records(io.BytesIO(zlib.compress(record[:-5], wbits=31))))


def test_blocks_of_careless_markup():
    page = ("<title>t</title><script>var a='<p>no</p>'</script><p>one<b> two<br>three<p title='>'>&amp;&nbsp; four"
            "<!-- no --><ul><li><a href=x>five</a><li>six</ul><div")
    assert [b.text for b in blocks(page)] == ["one two three", "& four", "five", "six", "<div"]
    assert blocks("") == []


def test_icons_do_not_hide_the_text_after_them():
    pages = {"<p>one <svg class='x'/> two<p>three": ["one two", "three"],
             "<svg-icon></svg-icon><p>one</p><select-menu>two</select-menu><p>three": ["one", "two", "three"],
             "<p>one <svg><g><text>no</text><title/></g></svg>two": ["one two"],
             "<svg><foreignObject><p>no</p></foreignObject><text>no</text></svg><p>one": ["one"],
             "<p>one<svg><path d='M0'></p>two<svg><path><h1>three</h1>": ["one", "two", "three"],
             "<script >no</script ><style>no</style x>one<select><option>no</select>": ["one"]}
    assert {page: [b.text for b in blocks(page)] for page in pages} == pages


def test_article_text_without_its_surroundings(spark):
    layouts = Layouts([f"word{n}" for n in range(300)])
    labeller = train_labeller([layouts.page() for _ in range(1200)])
    fresh = [Layouts([f"other{n}" for n in range(300)], seed).page() for seed in range(100, 300)]
    wrong = sum((labels != np.array(truth)).sum() for labels, (_, truth)
                in zip(labeller.label([page for page, _ in fresh]), fresh))
    assert wrong <= 0.03 * sum(len(truth) for _, truth in fresh)
    page = ("<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>Title here</h1><p>A  first &lt;line"
            "&gt; of text.</p><p>And a second one.</p></article><footer>&copy; 2020</footer></body>")
    table = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(table, labeller).collect()}
    assert found == {1: "Title here\nA first <line> of text.\nAnd a second one.", 2: "", 3: ""}


def test_held_out_documents_get_their_language(spark):
    tables = tables_dir("sf0.1")
    truth = load_table(spark, tables, "documents").select("doc_id", "lang")
    held = document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 ?!", None),
            (5, "", "de"), (6, "the dog", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(table, fit_languages(table), "doc_id")
    assert {r.document.doc_id: r.lang_pred for r in found.collect()} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    untaught = identify_languages(table, fit_languages(table.where("lang is null")), "doc_id")
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(language_id, "train", lambda texts, labels: taken.append((texts, labels)))
    rows = [(None, f"word{n} and more", "en") for n in range(900)] + [(None, "le même", "fr")] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language_id.fit_languages(docs, sample_documents=30, sample_characters=10)
    texts, labels = taken[0]
    assert 10 <= labels.count("en") <= len(texts) <= 120 and max(map(len, texts)) <= 10


def test_every_word_of_a_block_is_read():
    first, second = ([Block(("article p",), " ".join(["same"] * 200 + [last]), 0)] for last in ("one", "two"))
    a, b = inputs([first, second])
    assert (a != b).any() and np.array_equal(inputs([first])[0], a)


def test_transducer_stays_small_inside_one_long_word(monkeypatch):
    monkeypatch.setattr(token_counts, "_MOVES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    counts, word = token_counts.ChunkCounts(path), "".join(random.Random(1).choices("abcdefghijklmnop", k=20_000))
    assert counts.of_text(word) == len(Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids)
    assert len(counts._piece._moves) <= 2001
