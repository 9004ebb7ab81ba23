"""Benchmark passages in documents against a search of every window at every word."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from tierwise.llm import fm_index, jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, window=10):
    phrases = {}
    for item, text in items:
        w = words(text)
        for n in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[n : n + window]), set()).add(item)
    sizes = {len(p) for p in phrases}
    result = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for n in range(len(w) - size + 1):
                if owners := phrases.get(tuple(w[n : n + size])):
                    hit.update(range(n, n + size))
                    found |= owners
        result[i] = (len(w), len(hit), sorted(found))
    return result


def test_documents_with_planted_passages(spark, sf_medium, odd_texts):
    rng = random.Random(3)
    items = [(r.item_id, r.text) for r in jobs.table(spark, sf_medium, "benchmark").collect()]
    items += [(900, "one two"), (901, None), (902, "..."), (903, "ONE two three"), (904, items[0][1]), (905, "word " * 14)]
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf_medium, "documents").collect()}
    texts |= {5000 + n: t for n, t in enumerate(odd_texts)}
    for n in range(60):  # a passage, whole or in part, somewhere in a text
        passage, text = words(rng.choice(items[:40])[1]), (texts[n] or "").split(" ")
        cut, at = rng.randrange(4, len(passage)), rng.randrange(len(text))
        texts[6000 + n] = " ".join([*text[:at], *passage[:cut], *text[at:]])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = fm_index.contamination(table, benchmark).collect()
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), list(r.items)) for r in rows}
    assert found == brute(texts, items)
    assert fm_index.contamination(table.where("false"), benchmark).count() == 0
    assert all(not r.spans for r in fm_index.contamination(table, benchmark.where("false")).collect())


def test_benchmark_in_parts_and_items_without_id(spark, monkeypatch):
    texts = {1 << 60: "x a b c d e f g h i j k l", (1 << 60) + 1: "one two three", 2: None, 3: "b c d e f g h i j k l m"}
    items = [(n, t) for n, t in enumerate(["a b c d e f g h i j", "c d e f g h i j k l", "one two", "TWO three", "nothing", "b c d e f g h i j k l m"])]
    table = spark.createDataFrame([*texts.items(), (None, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "x a")], "item_id long, text string")
    whole = sorted(map(str, fm_index.contamination(table, benchmark).collect()))
    cut = sorted(map(str, fm_index.without_passages(table, benchmark).collect()))
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), list(r["items"])) for r in fm_index.contamination(table, benchmark).collect()}
    expected = brute({**texts, None: "one two"}, [*items, (-1, "x a")])  # -1 stands for the item without an id
    assert found == {i: (n, hit, [x for x in named if x != -1]) for i, (n, hit, named) in expected.items()}
    monkeypatch.setattr(fm_index, "PHRASE_BYTES", 20)
    assert whole == sorted(map(str, fm_index.contamination(table, benchmark).collect()))
    assert cut == sorted(map(str, fm_index.without_passages(table, benchmark).collect()))


def test_windows_that_repeat_are_searched_once():
    phrases = fm_index.Phrases([(1, "word " * 10_000), (2, "word " * 5_000)])
    assert len(phrases.rows) == 1
    [row] = fm_index.search(phrases, pd.Series(["word " * 100_000])).itertuples()
    assert (row.spans, row.items) == ([{"start": 0, "end": 100_000}], [1, 2])


def test_cutting_passages(spark):
    item = "a b c d e f g h i j k"
    texts = ["Keep, this. A b c-d e f g h i j K! and é this", item, "nothing here", None, ""]
    table = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    cut = {r.doc_id: r.text for r in fm_index.without_passages(table, benchmark).collect()}
    assert cut == {0: "Keep, this. ! and é this", 1: None, 2: "nothing here", 3: None, 4: ""}


@pytest.mark.parametrize("size, symbols", [(1, 1), (50, 2), (400, 3), (3000, 40)])
def test_index_finds_every_occurrence(size, symbols):
    rng = np.random.default_rng(size)
    text = rng.integers(1, symbols + 1, size)
    index = fm_index.FMIndex(text)
    for length in (1, 2, 5):
        phrase = rng.integers(1, symbols + 2, length)
        low, high = index.ranges(phrase[None, :], np.array([length]))
        want = [n for n in range(size - length + 1) if (text[n : n + length] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want
