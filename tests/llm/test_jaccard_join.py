"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tierwise.llm import jaccard_join, jobs

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}


def brute(texts, width, per_cent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if 100 * min(len(x), len(y)) >= per_cent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= per_cent * (len(x) + len(y) - both):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, per_cent", [(3, 90), (5, 80)])
def test_all_links_are_found(spark, sf_medium, odd_texts, width, per_cent):
    """Documents, odd texts, and made-up families whose members differ by a few words."""
    rng = random.Random(width)
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf_medium, "documents").where("doc_id < 400").collect()}
    texts |= {10_000 + n: t for n, t in enumerate(odd_texts)}
    for family in range(60):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((4, 11, 20, 60, 200)))]
        for member in range(12):
            changed = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts[20_000 + 100 * family + member] = " ".join(changed)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table, width, per_cent).collect()}
    assert found == brute(texts, width, per_cent)


@pytest.mark.parametrize("per_cent", [50, 60, 66, 80])
def test_sets_of_distant_size_classes_share_a_key(per_cent):
    """The smaller set lies in the larger one, which has as many n-grams as a link allows."""
    rng = np.random.default_rng(per_cent)
    for size in range(1, 300):
        grams = np.unique(rng.integers(0, 2**64, 100 * size // per_cent, np.uint64))
        part = np.sort(rng.permutation(grams)[:size])
        assert np.isin(jaccard_join.fragment_keys(part, per_cent), jaccard_join.fragment_keys(grams, per_cent)).any(), size


def test_large_groups_in_blocks(spark, monkeypatch):
    """A family cut into many blocks gives the same groups."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(150)]
    texts = {}
    for n in range(120):
        changed = list(words)
        for _ in range(rng.randrange(5)):
            changed[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts[n] = " ".join(changed)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table, 3, 90).collect()}
    assert found == brute(texts, 3, 90)


def test_no_documents(spark, no_documents):
    assert jaccard_join.similar_documents(no_documents, 3, 90).count() == 0
