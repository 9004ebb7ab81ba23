"""Cross-polytope search against brute force, and vectors that take no part."""

from __future__ import annotations

import math

import numpy as np

from tierwise.llm import cross_polytope, jobs


def brute(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    scores = sorted((-float((v * vectors[query]).sum()), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def test_recall_on_all_queries(spark, sf_medium):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in jobs.table(spark, sf_medium, "embeddings").collect()}
    rows = jobs.nearest_vectors(spark, sf_medium).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - float((vectors[r.query_id] * vectors[r.vec_id]).sum())) < 1e-12
    queries = [i for i in vectors if i % 20 == 0]
    assert sorted(found) == queries
    hits = [len(set(found[q]) & set(brute(vectors, q, 20))) for q in queries]
    assert sum(hits) >= 0.9 * 20 * len(queries)


def test_small_tables_give_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "BUCKET", 6)
    rng = np.random.default_rng(2)
    vectors = {n: rng.normal(size=64 if n < 15 else 48) for n in range(40)}
    table = spark.createDataFrame([(n, v.tolist()) for n, v in vectors.items()], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(cross_polytope.nearest(table, table, 20).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(15):
        assert found[query] == brute({n: vectors[n] for n in range(15)}, query, 20), query
    assert {len(found[query]) for query in range(15, 40)} == {20}


def test_copies_ties_lengths_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(6, 5))
    rows = [(n, base[n % 6].tolist()) for n in range(300)] + [(1000 + n, (3 * base[n]).tolist()) for n in range(3)]
    rows += [(2000, None), (2001, [0.0] * 5), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [math.nan] * 5), (2004, [math.inf] * 5)]
    rows += [(2005, []), (2006, [1.0, 2.0]), (2007, [-0.0, 1.0]), (2008, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    answers: dict[int, list] = {}
    for r in cross_polytope.nearest(table, table, 4, probes=16).collect():
        answers.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    vectors = {i: np.array(v) for i, v in rows[:303]}
    for query in vectors:
        assert [i for _, i in sorted(answers[query])] == brute(vectors, query, 4), query
    assert not {2000, 2001, 2002, 2003, 2004, 2005} & answers.keys()
    assert {i for _, i in answers[2006]} == {2007, 2008}
    assert cross_polytope.nearest(table.where("false"), table, 4).count() == 0
