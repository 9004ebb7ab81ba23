"""Nearest vectors by inner product with cross-polytope hashing.

A hash turns unit vectors by a pseudo-random rotation (signs and fast Hadamard transforms,
three times) and names the nearest signed axis. An index has several such tables. A query
looks into the buckets of its nearest axes in each table, and what it finds there is ranked
by exact inner products in double precision. A query that finds too few vectors there is
compared with all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.shared import stage

TABLES, PROBES = 12, 12
#: Vectors of a bucket that one task compares with its queries at a time.
BUCKET = 20_000
CODES = "id long, dim int, band int, vector array<double>, ids array<long>, table int, bucket int"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Rows times the normed Hadamard matrix; their length is a power of two."""
    size, half = x.shape[1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each row to every signed axis after the rotation of `table`."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice((-1.0, 1.0), (3, size))
    for row in signs:
        x = hadamard(x * row)
    return np.concatenate((x, -x), 1)


def hashed(vectors: DataFrame, probes: int, tables: int) -> DataFrame:
    """Each vector once for each table and each of its `probes` nearest axes."""

    def code(batches):
        for batch in batches:
            for _, part in batch.groupby("dim"):
                x = np.stack(part["vector"].to_numpy())
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    near = np.argsort(-axes(x, table), axis=1, kind="stable")[:, :probes]
                    rows = part.loc[part.index.repeat(near.shape[1])]
                    yield rows.assign(table=table, bucket=near.reshape(-1))

    return vectors.select("id", "dim", "band", "vector", "ids").mapInPandas(code, CODES)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest found of each query, or all if there are fewer, the largest inner product first.

    `vectors` has vec_id and embedding; `queries` has the vec_id of rows to search for, which
    don't find themselves. Ties go to the smaller vec_id. Vectors that are null, zero or have
    null, infinite or missing numbers take no part; vectors of another length don't meet.
    Equal vectors are hashed and compared once: the k + 1 smallest ids stand for them.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    usable = vectors.select("vec_id", F.transform(vector, lambda x: x + F.lit(0.0)).alias("vector"))
    usable = usable.where("vec_id is not null and vector is not null").where(finite).withColumn("norm", norm).where("norm > 0 and norm < double('inf')")
    # Bands of similar length: within one, the nearest direction has the largest inner product.
    usable = usable.withColumn("band", F.round(2 * F.log2("norm")).cast("int")).withColumn("dim", F.size("vector")).distinct()
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), "vector")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    least = usable.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector", "band", "dim")
    distinct = stage(least.agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("id", F.col("ids")[0]), "vectors")
    wanted = distinct.join(asked.select("vector").distinct(), "vector", "left_semi")

    index = stage(hashed(distinct, 1, tables), "index")
    place = ["dim", "band", "table", "bucket"]
    # As many rows as there are buckets: bands x tables x signed axes.
    parts = index.groupBy(*place).agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("parts"))
    held = index.join(parts, place).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    bands = distinct.select("dim", F.col("band").alias("other")).distinct()
    probed = hashed(wanted, probes, tables).join(bands, "dim").withColumn("band", F.col("other")).drop("other")
    spread = parts.select(*place, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    probed = probed.join(spread, place)

    def rank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            found = found.sort_values("id")
            x = np.stack(found["vector"].to_numpy())
            ids, copies = found["id"].to_numpy(), found["ids"].to_numpy()
            for start in range(0, len(asked), 256):
                some = asked.iloc[start : start + 256]
                q = np.stack(some["vector"].to_numpy())
                best = np.argsort(-np.round(q @ x.T, 14), axis=1, kind="stable")[:, : k + 1]
                score = (q[:, None, :] * x[best]).sum(2)
                out.append(pd.DataFrame({"query": np.repeat(some["id"].to_numpy(), best.shape[1]), "id": ids[best].reshape(-1),
                                         "score": score.reshape(-1), "ids": copies[best].reshape(-1)}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query", "id", "score", "ids"], dtype=object)

    def best(held: DataFrame, probed: DataFrame, keys: list[str]) -> DataFrame:
        met = held.groupBy(*keys).cogroup(probed.groupBy(*keys)).applyInPandas(rank, "query long, id long, score double, ids array<long>")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return met.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)

    near = stage(best(held, probed, [*place, "part"]), "near")
    enough = near.groupBy("query").agg(F.sum(F.size("ids")).alias("found")).where(F.col("found") > k).select("query")
    lacking = stage(wanted.join(enough, F.col("id") == F.col("query"), "left_anti"), "lacking")
    lengths = distinct.join(lacking.select("dim").distinct(), "dim", "left_semi").groupBy("dim")
    blocks = lengths.agg(F.ceil(F.count("*") / BUCKET).cast("int").alias("parts"))
    every = distinct.join(blocks, "dim").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    lacking = lacking.join(blocks, "dim").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    top = near.join(enough, "query", "left_semi").unionByName(best(every, lacking, ["dim", "part"]))
    ranked = F.array_sort(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("away"), i.alias("vec_id"))))))
    answers = top.groupBy("query").agg(F.slice(ranked, 1, k + 1).alias("found"))
    known = wanted.select("vector", F.col("id").alias("query")).join(answers, "query").select("vector", "found")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    listed = asked.join(known, "vector").select("query_id", F.posexplode(others).alias("n", "f"))
    return listed.select("query_id", (F.col("n") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), (-F.col("f.away")).alias("score"))
