"""Find phrases whose words stand together more often than chance, by counting them in word tries.

1. The phrases of a few million words at a time are counted where the texts are read, and each
   goes once, with its count, to the part that its hash names. There are as many parts as the
   texts need, so that a part stays small at any corpus size, and no phrase is sent everywhere.
2. A part first adds counts up by hash. That never makes less than the count of a phrase, so those
   that stay below the least count can't be frequent.
3. The others are put into a double-array trie. All phrases of the part step through it at once, a
   word at a time, and their counts are added up at the states where they end.

Texts are read twice, first for the totals of words, and what moves grows with the texts alone.
Words are told apart by 64-bit hashes that include the language; only words made to collide would.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.shared import freeing, stage

#: Bytes of text whose phrases make up a part, about.
PART = 1 << 24
#: Bytes of text handled at a time, and words whose phrases are counted before they are sent.
BYTES = 1 << 21
HELD = 1 << 21
#: Words that occur OFTEN among HELD get short numbers, the commonest first; RARE stands for any other.
OFTEN, RARE = 20, (1 << 16) - 1
NO_LANGUAGE = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Every separator becomes a full stop, a tab a space; lower-casing bytes changes A-Z alone.
_PLAIN = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" " + b"." * 9)
_STOP, _SPACE = b". "
_BASE = 0xD1342543DE82EF95  # odd, so that it has an inverse modulo 2^64
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def powers_of(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Block:
    """Words of one language: where each starts and ends in `data`, its hash, and the number of its piece.

    A hash is the sum of the word's bytes times powers of a number modulo 2^64, from running sums over all bytes.
    """

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, lang: str, data: bytes):
        self.lang, self.data = lang, data
        if len(Block.powers) <= len(data):
            size = max(len(data), BYTES) + 1
            Block.powers, Block.inverses = powers_of(_BASE, size), powers_of(pow(_BASE, -1, 1 << 64), size)
        chars = np.frombuffer(data, np.uint8)
        edge = np.diff(((chars != _STOP) & (chars != _SPACE)).view(np.int8), prepend=0, append=0)
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[chars] * self.powers[: len(chars)])])
        codes = (sums[self.ends] - sums[self.starts]) * self.inverses[self.starts] + np.uint64(zlib.crc32(lang.encode()))
        self.codes = (codes ^ (codes >> np.uint64(32))) * _MIX
        self.pieces = np.cumsum(chars == _STOP, dtype=np.int32)[self.starts]

    def phrase(self, first: int, size: int) -> str:
        return b" ".join(self.data[self.starts[first] : self.ends[first + size - 1]].split()).decode()


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """All words, about BYTES of text at a time. Texts are cut between pieces only, where no phrase is."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def parts():
        for lang, texts in held.items():
            data, at = b".".join(texts), 0
            while at < len(data):
                end = data.rfind(b".", at, at + BYTES) if len(data) - at > BYTES else len(data)
                end = end if end > at else data.find(b".", at + 1)
                end = end if end > at else len(data)
                yield Block(lang, data[at:end])
                at = end

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(text.encode().lower().translate(_PLAIN))
            size += len(text)
            if size >= BYTES:
                yield from parts()
                held, size = {}, 0
    yield from parts()


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[list[Block]]:
    """The blocks of one language at a time, once there are about HELD words in all."""
    held: dict[str, list[Block]] = {}
    total = 0
    for block in blocks(batches):
        if len(block.codes):
            held.setdefault(block.lang, []).append(block)
            total += len(block.codes)
        if total >= HELD:
            yield from held.values()
            held, total = {}, 0
    yield from held.values()


def extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word each."""
    return (hashes ^ (hashes >> np.uint64(29))) * _MIX + codes


def phrase_hashes(codes: np.ndarray, pieces: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first words, hashes) of all phrases of 1, 2, ... words, each within a piece."""
    starts, hashes = np.arange(len(codes)), codes
    yield starts, hashes
    for size in range(2, longest + 1):
        inside = starts + size - 1 < len(codes)
        starts, hashes = starts[inside], hashes[inside]
        inside = pieces[starts] == pieces[starts + size - 1]
        starts, hashes = starts[inside], hashes[inside]
        hashes = extended(hashes, codes[starts + size - 1])
        yield starts, hashes


def runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, and where each run of them begins in it."""
    order = np.argsort(hashes)
    return order, np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))


def word_columns(longest: int) -> list[str]:
    """Columns with the hashes of a phrase's words; 0 after its last."""
    return [f"w{i}" for i in range(longest)]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part, of so many, that each phrase belongs to; it rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def word_totals(texts: DataFrame) -> DataFrame:
    """(lang, code, n) whose n add up to all word occurrences of each language; code is 0 for words that are rare here and there."""

    def count(batches):
        for held in gathered(batches):
            codes = np.concatenate([b.codes for b in held])
            order, first = runs(codes)
            n = np.diff(first, append=len(order))
            common = codes[order[first[n >= OFTEN]]]
            found = {"code": np.append(common, np.uint64(0)).view(np.int64), "n": np.append(n[n >= OFTEN], n[n < OFTEN].sum())}
            yield pd.DataFrame({"lang": held[0].lang, **found})

    found = texts.mapInPandas(freeing(count), "lang string, code long, n long")
    return found.groupBy("lang", "code").agg(F.sum("n").alias("n"))


PACKED = "lang string, part int, phrases binary, rare binary, counts binary, words binary"


def packed(held: list[Block], longest: int, parts: int, common: np.ndarray) -> Iterator[dict]:
    """The distinct phrases of some blocks of one language: a row of PACKED for each part.

    `phrases` has a row for each place in a phrase: the number of its word in `common`, from 1, or 0 after the last.
    `rare` has the codes of words that aren't there, and `words` spells the phrases of one word.
    """
    codes = np.concatenate([b.codes for b in held])
    shifts = np.cumsum([0] + [int(b.pieces[-1]) + 1 for b in held[:-1]])
    pieces = np.concatenate([b.pieces + shift for b, shift in zip(held, shifts)])
    found = list(phrase_hashes(codes, pieces, longest))
    sizes = np.repeat(np.arange(1, longest + 1, dtype=np.int8), [len(starts) for starts, _ in found])
    starts, hashes = (np.concatenate(x) for x in zip(*found))
    del found, pieces
    order, first = runs(hashes)
    counts = np.diff(first, append=len(order)).astype("<i4")
    order = order[first]
    starts, sizes, hashes = starts[order], sizes[order], hashes[order]
    cuts = np.searchsorted(part_of(hashes, parts), np.arange(parts + 1))
    del order, first, hashes

    numbers = np.full(len(codes) + longest, RARE, np.uint16)
    if len(common):
        by_code = np.argsort(common)
        place = by_code[np.minimum(np.searchsorted(common, codes, sorter=by_code), len(common) - 1)]
        numbers[: len(codes)] = np.where(common[place] == codes, place + 1, RARE)
    owner = np.repeat(np.arange(len(held)), [len(b.codes) for b in held])
    begin, end = (np.concatenate(x) for x in zip(*((b.starts, b.ends) for b in held)))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            # equal first words side by side take less room
            by_size = a + np.argsort((sizes[a:b].astype(np.uint64) << np.uint64(56)) + (codes[starts[a:b]] >> np.uint64(8)))
            at = starts[by_size] + np.arange(longest)[:, None]
            phrases = np.where(np.arange(longest)[:, None] < sizes[by_size], numbers[at], np.uint16(0))
            single = at[0, sizes[by_size] == 1]
            words = (held[k].data[i:j] for k, i, j in zip(owner[single].tolist(), begin[single].tolist(), end[single].tolist()))
            yield {
                "lang": held[0].lang, "part": part, "phrases": zlib.compress(phrases.tobytes(), 1),
                "rare": zlib.compress(codes[at[phrases == RARE]].tobytes(), 1),
                "counts": zlib.compress(counts[by_size].tobytes(), 1), "words": b" ".join(words),
            }


def phrase_counts(texts: DataFrame, totals: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, word columns, n, word) of every phrase of 1 to `longest` words that occurs `least` times; `word` spells single words.

    `totals` is from word_totals. Its commonest words only make what is sent shorter.
    """
    columns = word_columns(longest)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 + size // PART

    common = totals.where("code != 0").orderBy(F.desc("n"), "code").select("code").limit(RARE - 1).toArrow()["code"]
    common = texts.sparkSession.sparkContext.broadcast(common.to_numpy().view(np.uint64))

    def send(batches):
        for held in gathered(batches):
            yield from (pd.DataFrame([row]) for row in packed(held, longest, parts, common.value))

    def add(group: pd.DataFrame) -> pd.DataFrame:
        phrases, known = [], np.concatenate([np.zeros(1, np.uint64), common.value])
        for row in group.itertuples():
            numbers = np.frombuffer(zlib.decompress(row.phrases), np.uint16)
            codes = known[np.where(numbers == RARE, 0, numbers)]
            codes[numbers == RARE] = np.frombuffer(zlib.decompress(row.rare), np.uint64)
            phrases.append(codes.reshape(longest, -1))
        phrases = np.concatenate(phrases, axis=1)
        n = np.concatenate([np.frombuffer(zlib.decompress(c), "<i4") for c in group["counts"]])
        hashes = phrases[0]
        for codes in phrases[1:]:
            hashes = np.where(codes > 0, extended(hashes, codes), hashes)
        order, first = runs(hashes)
        often = np.repeat(np.add.reduceat(n[order], first, dtype=np.int64) >= least, np.diff(first, append=len(order)))
        some = np.sort(order[often])
        single = phrases[1] == 0 if longest > 1 else np.ones(len(n), bool)
        numbers = np.cumsum(single) - 1
        words = [w for row in group["words"] if row for w in row.split(b" ")]
        spelled = {int(phrases[0, i]): words[numbers[i]].decode() for i in some[single[some]].tolist()}
        found = counted(phrases[:, some].T, n[some], least)
        made = pd.DataFrame(found[0].view(np.int64), columns=columns)
        texts = [spelled[w] if alone else None for w, alone in zip(found[0][:, 0].tolist(), (found[0][:, 1:] == 0).all(1))]
        return made.assign(lang=np.full(len(made), group["lang"].iloc[0], object), n=found[1], word=np.array(texts, object))

    schema = f"lang string, {', '.join(f'{c} long' for c in columns)}, n long, word string"
    return texts.mapInPandas(freeing(send), PACKED).groupBy("lang", "part").applyInPandas(add, schema)


class DoubleArray:
    """A trie of phrases. The child of state s by digit d is the slot base[s] + d, if check[slot] is s.

    A word is DIGITS digits of its number among the words of all phrases, so that a state has
    few possible children and families of children fit between each other.
    """

    DIGITS = 3

    def __init__(self, phrases: list[np.ndarray], seed: int = 1):
        """`phrases`: one matrix of word codes for each length; a row is a phrase."""
        self.words = np.unique(np.concatenate([p.ravel() for p in phrases]))
        self.radix = int(np.ceil(len(self.words) ** (1 / self.DIGITS))) + 1
        single = np.arange(len(self.words))[:, None]
        rows = [self.digits(x) for x in (single, *(np.searchsorted(self.words, p) for p in phrases))]
        at = [np.zeros(len(r), np.int32) for r in rows]  # each phrase's node so far; 0 is the root
        parents, digits, total = [np.array([-1], np.int32)], [np.array([0], np.int32)], 1
        for depth in range(max(r.shape[1] for r in rows)):
            going = [i for i, r in enumerate(rows) if r.shape[1] > depth]
            edges, back = np.unique(np.concatenate([at[i] * self.radix + rows[i][:, depth] for i in going]), return_inverse=True)
            parents.append(edges // self.radix)
            digits.append(edges % self.radix)
            for i, nodes in zip(going, np.split(back, np.cumsum([len(at[i]) for i in going])[:-1])):
                at[i] = (nodes + total).astype(np.int32)
            total += len(edges)
        del rows, edges, back, nodes
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        bases, size = self._placed(parent[1:], digit[1:], total, np.random.default_rng(seed))
        slot = bases[parent] + digit
        slot[0] = 0
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slot], self.check[slot[1:]] = bases, slot[parent[1:]]
        self.depth = np.zeros(size, np.int8)  # in words; 0 between words
        level = np.repeat(np.arange(len(parents)), [len(x) for x in parents])
        self.depth[slot] = np.where(level % self.DIGITS == 0, level // self.DIGITS, 0)
        self.first = slot[at[0]]

    def digits(self, numbers: np.ndarray) -> np.ndarray:
        powers = self.radix ** np.arange(self.DIGITS - 1, -1, -1)
        return np.stack([(numbers[:, i] // p % self.radix).astype(np.int32) for i in range(numbers.shape[1]) for p in powers], axis=1)

    def _placed(self, parent: np.ndarray, digit: np.ndarray, total: int, rng) -> tuple[np.ndarray, int]:
        """A base for each node at which the slots of all its children are free, and the number of slots.

        Large families come first, while the slots are still empty; those that meet a taken slot try again.
        """
        order = np.argsort(parent, kind="stable")
        digit, (heads, starts, sizes) = digit[order], np.unique(parent[order], return_index=True, return_counts=True)
        largest = np.argsort(-sizes, kind="stable")
        heads, starts, sizes = heads[largest], starts[largest], sizes[largest]
        slots = int(max(2 * total, (sizes * np.cumsum(sizes)).max() / 4)) + 2 * self.radix + 1
        free, bases = np.ones(slots, bool), np.zeros(total, np.int32)
        free[0], todo, again = False, 0, np.zeros(0, np.int64)
        while todo < len(heads) or len(again):
            # as many families at a time as hardly get into each other's way
            room = max(1, slots // (2 * int(sizes[again[0] if len(again) else todo]) ** 2))
            more = max(0, room - len(again))
            now = np.concatenate([again, np.arange(todo, min(len(heads), todo + more))])
            todo = min(len(heads), todo + more)
            family = np.repeat(np.arange(len(now)), sizes[now])
            inner = np.arange(len(family)) - np.repeat(np.cumsum(sizes[now]) - sizes[now], sizes[now])
            tried = rng.integers(1, slots - self.radix, len(now))
            at = tried[family] + digit[starts[now][family] + inner]
            by_slot = np.argsort(at, kind="stable")
            bad = ~free[at]
            bad[by_slot[1:][np.diff(at[by_slot]) == 0]] = True
            failed = np.zeros(len(now), bool)
            failed[family[bad]] = True
            free[at[~failed[family]]] = False
            bases[heads[now[~failed]]] = tried[~failed]
            again = now[failed]
        return bases, slots

    def states(self, codes: np.ndarray, pieces: np.ndarray) -> Iterator[np.ndarray]:
        """The states that all positions reach after one word, two words, ... of a piece; positions without one drop out."""
        return (state for _, state in self.steps(codes, pieces))

    def steps(self, codes: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As `states`, with the place of the last word before each state."""
        numbers = np.searchsorted(self.words, codes)
        numbers[numbers == len(self.words)] = 0
        numbers[self.words[numbers] != codes] = -1
        at = np.flatnonzero(numbers >= 0)
        state = self.first[numbers[at]]
        while len(state):
            yield at, state
            at = at + 1
            inside = at < len(numbers)
            inside[inside] = (numbers[at[inside]] >= 0) & (pieces[at[inside]] == pieces[at[inside] - 1])
            at, state = at[inside], state[inside]
            for power in (self.radix**k for k in range(self.DIGITS - 1, -1, -1)):
                reached = self.base[state] + numbers[at] // power % self.radix
                found = self.check[reached] == state
                at, state = at[found], reached[found]

    def path(self, states: np.ndarray, depth: int) -> np.ndarray:
        """The word codes that lead to each state at a depth."""
        numbers = np.zeros((len(states), depth), np.int64)
        for k in range(depth * self.DIGITS - 1, -1, -1):
            parents = self.check[states]
            numbers[:, k // self.DIGITS] += (states - self.base[parents]) * self.radix ** (self.DIGITS - 1 - k % self.DIGITS)
            states = parents
        return self.words[numbers]


def counted(phrases: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of `phrases` (word codes, 0 after the last) whose numbers `n` add up to `least`, and these sums."""
    longest = phrases.shape[1]
    sizes = (phrases > 0).sum(1)
    if not len(sizes):
        return phrases, n.astype(np.int64)
    trie = DoubleArray([phrases[sizes == size, :size] for size in range(1, longest + 1)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    totals = np.zeros(len(trie.check), np.int64)
    for depth, (at, state) in enumerate(trie.steps(phrases[phrases > 0], row), 1):
        whole = sizes[row[at]] == depth  # others begin or end inside a phrase
        totals += np.bincount(state[whole], n[row[at[whole]]], len(totals)).astype(np.int64)
    rows, sums = [], []
    for depth in range(1, longest + 1):
        held = np.flatnonzero((totals >= least) & (trie.depth == depth))
        rows.append(np.pad(trie.path(held, depth), ((0, 0), (0, longest - depth))))
        sums.append(totals[held])
    return np.concatenate(rows), np.concatenate(sums)


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to `longest` words of each language whose parts attract each other most.

    `documents` has `lang` (null: und) and `text` (null: empty); other columns are ignored. Phrases
    lie within pieces between marks of punctuation and line ends. A phrase with a occurrences is cut
    in two where its parts, with l and r occurrences, make floor(1000000 a a / (l r)) least; ties go
    to the first cut. Phrases that a longer one with `absorbed` per cent of their occurrences
    contains are left out. Equal scores are ordered by a, then by phrase. Columns: lang, rank,
    phrase, a, l, r, n (words of the language), score. No documents give no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.filter(F.array(*word_columns(longest)), lambda w: w != 0).alias("words")
    totals = stage(word_totals(texts), "word-totals")
    counts = stage(phrase_counts(texts, totals, least, longest).select("lang", words, F.size(words).alias("size"), "n", "word"), "phrase-counts")
    frequent = counts.where("size > 1").select("lang", "words", "size", F.col("n").alias("a"))

    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), F.slice("words", F.lit(1), k).alias("first"), F.slice("words", k + 1, F.col("size") - k).alias("rest")),
    )
    cut = frequent.select("words", "a", F.explode(cuts).alias("cut")).select("words", "a", "cut.*")
    cut = cut.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cut = cut.join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    big = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cut = cut.withColumn("over", big["a"] * big["a"] * F.lit(1_000_000)).withColumn("under", big["l"] * big["r"])
    cut = cut.withColumn("score", F.expr("over div under"))
    best = cut.groupBy("words").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("words", "best.*")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.slice("words", i, k)),
        )
    )
    within = frequent.where("size > 2").select(F.explode(inner).alias("words"), F.col("a").alias("longer"))
    within = within.groupBy("words").agg(F.max("longer").alias("longer"))
    kept = frequent.join(within, "words", "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    # Phrases are spelled once few are left: those that only their spelling can still rule out, and the found ones.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = kept.join(best, "words").withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    leading = stage(leading.select("lang", "words", "a", "l", "r", "score"), "leading-phrases")
    spelled = counts.where("size = 1").select(F.col("words")[0].alias("code"), "word")
    spelled = leading.select("words", F.posexplode("words").alias("place", "code")).join(spelled, "code").groupBy("words")
    spelled = spelled.agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    phrases = leading.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
