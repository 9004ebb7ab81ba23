"""Link documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

The method is vertical partitioning. N-grams have one global order, by their hash. That
order is cut into more fragments than two similar sets can have differences, so similar sets
agree on at least one fragment whole. Documents that agree on a fragment meet in a group.
Many share no more than a passage, and most meet in several groups, so groups first compare
parity bits: two sets differ in at least as many n-grams as bits, and too many rule a link
out. Of what remains, each document is in one group. There, overlaps are counted fragment by
fragment and summed for each pair, and pairs that reach the threshold link. Nothing is sampled
or capped, so every link is found.

Equal sets count once. A large group is cut into blocks, and each pair of blocks is a group
of its own. A group returns its connected parts, not its pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import connected_components, discard, freeing, stage

U = np.uint64
SPACES = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
BASE = U(0x9E3779B97F4A7C15)
INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Limits of a block: n-grams and documents.
BLOCK_GRAMS, BLOCK_SETS = 1 << 20, 1500
#: Columns and rows of the parts in which a block's matrices are worked out.
COLUMNS, ROWS = 1024, 256
#: Bits that tell which documents are in a group; a prime, so that any step between ids spreads.
MARKS = 16_777_213
GROWTH = 1.5
#: Parts of the key space that are searched one after the other, so that shuffle files take less room.
SLICES = 4
IDENTITY = "doc_id long, n_shingles long, low long, high long"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, U)
    out[:1] = 1
    return np.cumprod(out, dtype=U)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams of `width` words.

    Words are parted by blanks, tabs and line ends; A-Z counts as a-z. A text with fewer words
    is one n-gram; without words, or null, it has none. Word hashes are differences of a
    running sum over the bytes, so no word becomes a Python object.
    """
    data = [(t or "").encode().lower() for t in texts]
    bytes_ = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    sizes = np.array([len(d) + 1 for d in data])
    word = ~SPACES[bytes_]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], word)).astype(np.int8)))
    begin, end = edge[::2], edge[1::2]
    total = np.concatenate((np.zeros(1, U), np.cumsum((bytes_ + U(1)) * powers(BASE, len(bytes_)), dtype=U)))
    words = mix((total[end] - total[begin]) * powers(INVERSE, len(bytes_))[begin])
    ends = np.searchsorted(begin, np.cumsum(sizes))
    found, at = [], 0
    for stop in ends.tolist():
        own, at = words[at:stop], stop
        n = min(width, len(own))
        grams = np.full(max(0, len(own) - n + 1) if n else 0, U(n))
        for k in range(n):
            grams = mix(grams + own[k : len(own) - n + 1 + k])
        found.append(np.unique(grams))
    return found


def size_class(n: int) -> tuple[int, int]:
    """Number and largest size of the class of sets of size n; classes grow by GROWTH."""
    k, top = 0, 1
    while n > top:
        k, top = k + 1, max(top + 1, int(top * GROWTH))
    return k, top


def fragment_keys(grams: np.ndarray, per_cent: int) -> np.ndarray:
    """A key for each fragment of a sorted set; similar sets share at least one.

    Linked sets of at most `top` n-grams each differ in at most D = 2 * top * (1 - t) / (1 + t)
    of them. The order is cut into D + 1 fragments and a few more, which make up for fragments
    that are empty in both sets: those have no key unless a set has more of them than that.
    A set also has keys of each larger size class that a linked set can fall into.
    """
    number, top = size_class(len(grams))
    classes = [(number, top)]
    while 100 * len(grams) >= per_cent * (top + 1):
        number, top = size_class(top + 1)
        classes.append((number, top))
    sums = np.concatenate((np.zeros(1, U), np.cumsum(mix(grams), dtype=U)))
    keys = []
    for k, most in classes:
        differ = 2 * most * (100 - per_cent) // (100 + per_cent)
        spare = 1 + (2 + differ // 32 if differ else 0)
        count = differ + spare
        marks = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(U)
        cuts = np.concatenate(([0], np.searchsorted(grams, marks), [len(grams)]))
        key = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(count, dtype=U) + U(k << 40)))
        full = cuts[1:] > cuts[:-1]
        keys.append(key[full] if count - int(full.sum()) < spare else key)
    return np.concatenate(keys)


def parity(grams: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of n-grams fall on them: one to two for each n-gram, at least 64.

    Their number is a power of two, and halves laid over each other by xor are the next smaller one's.
    """
    width = max(64, 1 << len(grams).bit_length())
    return np.packbits(np.bincount((grams & U(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def described(documents: DataFrame, width: int, schema: str, column: Callable[[np.ndarray], object]) -> DataFrame:
    """doc_id, set size and a 128-bit sum of the set of every row, and what `column` makes of the set."""
    name = schema.split()[0]

    def build(batches):
        for batch in batches:
            for some, ids in portions(batch):
                sets = shingle_sets(some, width)
                yield pd.DataFrame(
                    {
                        "doc_id": ids,
                        "n_shingles": [len(s) for s in sets],
                        "low": [int(s.sum(dtype=U).astype(np.int64)) for s in sets],
                        "high": [int(mix(s ^ BASE).sum(dtype=U).astype(np.int64)) for s in sets],
                        name: [column(s) for s in sets],
                    }
                )

    # ids travel as text: pandas would read integers beside a null as floats
    texts = documents.select(F.col("doc_id").cast("string"), "text")
    found = texts.mapInPandas(freeing(build), f"{IDENTITY.replace('doc_id long', 'doc_id string')}, {schema}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def portions(batch: pd.DataFrame, chars: int = 1 << 19):
    """Texts and ids of a batch in parts of about `chars` characters."""
    sizes = batch["text"].str.len().fillna(0).cumsum() // chars
    for _, part in batch.groupby(sizes.to_numpy(), sort=True):
        yield part["text"].where(part["text"].notna(), None).tolist(), part["doc_id"]


def linked_parts(ids: np.ndarray, sets: list[np.ndarray], per_cent: int) -> np.ndarray:
    """For each set the smallest id that links reach inside this group."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    place = np.cumsum(shared) - 1
    held = shared[column]
    owner, column = owner[held], place[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):  # a fragment of the order; its partial overlaps
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        overlap += part @ part.T
    # intersection and union add up to both sizes
    return connected(ids, overlap, lambda some, o: (100 + per_cent) * o >= per_cent * (sizes[some, None] + sizes[None, :]))


def near_parts(ids: np.ndarray, sizes: np.ndarray, parities: list[bytes], per_cent: int) -> np.ndarray:
    """As linked_parts, but pairs link unless their parity bits differ too much for a link."""
    width = min(map(len, parities))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, width)) for p in parities])
    alike = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, width, COLUMNS // 8):
        signs = 1 - 2 * np.unpackbits(bits[:, first : first + COLUMNS // 8], axis=1).astype(np.float32)
        alike += signs @ signs.T

    def may_link(some: slice, alike: np.ndarray) -> np.ndarray:
        differ = (8 * width - alike) / 2
        return (100 + per_cent) * differ <= (100 - per_cent) * (sizes[some, None] + sizes[None, :])

    return connected(ids, alike, may_link)


def connected(ids: np.ndarray, pairs: np.ndarray, link: Callable[[slice, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each id the smallest one that links reach, where `link` judges rows of the matrix `pairs`."""
    links = np.empty(pairs.shape, bool)
    for first in range(0, len(ids), ROWS):
        some = slice(first, first + ROWS)
        links[some] = link(some, pairs[some].astype(np.float64))
    root, free = np.full(len(ids), -1), np.ones(len(ids), bool)
    for n in np.argsort(ids, kind="stable"):
        wave = np.array([n]) if free[n] else []
        while len(wave):
            free[wave] = False
            root[wave] = n
            wave = np.flatnonzero(links[wave].any(0) & free)
    return ids[root]


def marks(ids: DataFrame) -> np.ndarray:
    """A bit for each id, at its remainder by MARKS: of a fixed size, to pass over most other rows unread.

    Ids that share a bit with one of them are sorted out by a join later.
    """
    slots = ids.select(F.pmod("id", F.lit(MARKS)).cast("int").alias("slot"))
    words = slots.groupBy(F.expr("slot div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, slot % 32))").alias("bits"))
    found = np.zeros(MARKS // 32 + 1, np.int64)
    for row in words.collect():
        found[row.word] = row.bits
    return found


def meetings(members: DataFrame) -> DataFrame:
    """id and the places where it meets others, for members (root, id, n_shingles) of groups.

    A place is a pair of blocks of a group; a small group has one block.
    """
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_GRAMS, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id", "root"), F.col("blocks")).cast("int")
    meets = members.join(blocks, "root").select("root", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    place = F.struct("root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    return meets.groupBy("id").agg(F.collect_set(place).alias("places"))


def links(sets: DataFrame, members: DataFrame, parts: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Edges (a, b) that `parts` finds among `sets` (doc_id and more) that meet as members of a group."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"a": group["doc_id"], "b": parts(group)})

    placed = sets.join(meetings(members), F.col("doc_id") == F.col("id")).select(*sets.columns, F.inline("places"))
    return stage(placed.groupBy("root", "a", "b").applyInPandas(link, "a long, b long").where("a != b").distinct(), "links")


def groups_of(keyed: DataFrame) -> DataFrame:
    """root (the smallest id) and id for all that share a key with others."""
    groups = keyed.groupBy("key").agg(F.min("id").alias("root"), F.max("id").alias("last")).where("root < last")
    # Both sides grow with the documents, and a merge join's hot keys can be split.
    return keyed.join(groups.hint("shuffle_merge"), "key").select("root", "id").distinct()


def similar_documents(documents: DataFrame, width: int, per_cent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `documents` (doc_id, text).

    Two rows link when 100 * intersection >= per_cent * union of their sets (per_cent 50 to 99);
    component_id is the smallest doc_id that links reach. Rows without words link with nothing.
    Rows that repeat a doc_id are one document.
    """
    identity = ["n_shingles", "low", "high"]
    rows = stage(described(documents, width, "parity binary", parity), "sets")
    keys = described(documents, width, "keys array<long>", lambda s: fragment_keys(s, per_cent).astype(np.int64) if len(s) else [])
    distinct = keys.where("n_shingles > 0 and doc_id is not null").groupBy(*identity)
    with_keys = stage(distinct.agg(F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys")), "keys")

    keyed = with_keys.select("id", F.explode("keys").alias("key"))
    slices = [stage(groups_of(keyed.where(F.pmod("key", F.lit(SLICES)) == n)), "groups") for n in range(SLICES)]
    shared = reduce(DataFrame.union, slices).distinct()
    distinct = stage(with_keys.drop("keys"), "distinct-sets")
    sizes = distinct.select("id", "n_shingles")
    members = stage(shared.join(sizes, "id").select("root", "id", "n_shingles"), "members")
    discard(with_keys, *slices)  # keys take about as much room as the texts
    near = links(
        rows.select("doc_id", "n_shingles", "parity"), members,
        lambda g: near_parts(g["doc_id"].to_numpy(), g["n_shingles"].to_numpy(), g["parity"].tolist(), per_cent),
    )
    near = connected_components(near).select(F.col("component").alias("root"), F.col("node").alias("id"))
    members = stage(near.join(sizes, "id").select("root", "id", "n_shingles"), "near-members")
    grouped = documents.sparkSession.sparkContext.broadcast(marks(members.select("id")))

    def hashed(batches):
        for batch in batches:
            slot = batch["doc_id"].to_numpy(np.int64) % MARKS
            batch = batch[grouped.value[slot >> 5] >> (slot & 31) & 1 > 0]
            for some, ids in portions(batch):
                yield pd.DataFrame({"doc_id": ids, "grams": [s.tobytes() for s in shingle_sets(some, width)]})

    known_ids = documents.select("doc_id", "text").where("doc_id is not null")
    grams = known_ids.mapInPandas(freeing(hashed), "doc_id long, grams binary")
    edges = links(
        grams, members, lambda g: linked_parts(g["doc_id"].to_numpy(), [np.frombuffer(x, U) for x in g["grams"]], per_cent)
    )
    linked = connected_components(edges)
    known = distinct.select(*identity, "id").join(linked, F.col("id") == F.col("node"), "left")
    known = known.select(*[F.col(c).alias(f"_{c}") for c in identity], F.coalesce("component", "id").alias("component_id"))
    same = [F.col(c) == F.col(f"_{c}") for c in identity]
    joined = rows.select("doc_id", *identity).join(known, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
