"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pandas as pd

from tierwise.llm import phrase_tries

SCHEMA = "lang string, text string, n string, words int"  # the last two only clash with names in use


def expected(rows, least, longest, absorbed, top):
    counts = collections.defaultdict(collections.Counter)
    for lang, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = set()
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in frequent.items():
            holders = [b for p, b in frequent.items() if len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if holders and 100 * max(holders) >= absorbed * a:
                continue
            cuts = [(seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        words = sum(a for p, a in seen.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, words, -score))
    return found


def made_up_rows(seed=5):
    rng = random.Random(seed)
    words = ["new", "York", "NEW", "york", "city", "é", "É", "10%", "a", "b", "c\x85d"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice("    \t,\n") for _ in range(60)), "x", 1) for _ in range(80)]
    return rows + [("en", None, None, None), ("fr", "", "x", 1), (None, " \t ", "x", 1), ("en", "same words " * 500, "x", 1)]


def test_equals_a_count_of_all_phrases(spark):
    rows = made_up_rows()
    for longest, top in ((3, 2000), (4, 7)):
        found = phrase_tries.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, longest, 50, top)
        assert {tuple(r) for r in found.collect()} == expected(rows, 5, longest, 50, top)


def test_many_tries_and_crowded_buckets_change_nothing(spark, monkeypatch):
    rows = made_up_rows(6)
    monkeypatch.setattr(phrase_tries, "PART", 50)
    found = phrase_tries.collocations(spark.createDataFrame(rows, SCHEMA), 5)
    assert {tuple(r) for r in found.collect()} == expected(rows, 5, 3, 50, 2000)


def test_texts_are_read_as_often_for_many_phrases_as_for_few(spark, monkeypatch):
    monkeypatch.setattr(phrase_tries, "PART", 200)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = made_up_rows(7)
    phrase_tries.collocations(spark.createDataFrame(rows, SCHEMA).mapInPandas(counted, SCHEMA), 5).collect()
    assert len(rows) <= read.value <= 3 * len(rows)


def test_no_documents_and_no_frequent_phrase(spark):
    assert phrase_tries.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_tries.collocations(spark.createDataFrame([("en", "once upon a time", "x", 1)], SCHEMA)).count() == 0


def test_trie_holds_each_phrase_and_no_other():
    rng = np.random.default_rng(1)
    codes = rng.integers(1, 2**63, 3000).astype(np.uint64)
    pairs = np.unique(codes[np.minimum(rng.zipf(1.3, (20000, 2)), 3000) - 1], axis=0)  # a few words begin most pairs
    trie = phrase_tries.DoubleArray([pairs])
    text = codes[np.minimum(rng.zipf(1.3, 50000), 3000) - 1]
    _, reached = trie.states(text, np.zeros(len(text)))
    found = collections.Counter(map(tuple, trie.path(reached, 2).tolist()))
    known = set(map(tuple, pairs.tolist()))
    assert found == collections.Counter(p for p in zip(text.tolist(), text[1:].tolist()) if p in known)


def test_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(phrase_tries, "BYTES", 30)
    text = "one two three. " * 20 + "a piece that is longer than what is handled at a time. end"
    whole = [b.phrase(i, 1) + str(b.codes[i]) for b in phrase_tries.blocks(iter([pd.DataFrame({"lang": ["en"], "text": [text]})])) for i in range(len(b.codes))]
    monkeypatch.setattr(phrase_tries, "BYTES", 1 << 21)
    [block] = phrase_tries.blocks(iter([pd.DataFrame({"lang": ["en"], "text": [text]})]))
    assert whole == [block.phrase(i, 1) + str(block.codes[i]) for i in range(len(block.codes))]
    assert len(set(block.codes[:3])) == 3 and (block.codes[:3] == block.codes[3:6]).all()
