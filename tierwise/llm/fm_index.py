"""Find passages of a benchmark in documents with an FM-index of each stretch of the corpus.

A task joins the words of many documents into one sequence, builds its Burrows-Wheeler
transform and a wavelet tree over it, and searches all phrases at once from their last word
to their first: each step narrows a phrase's range of suffixes by two ranks. Sampled suffix
positions locate the occurrences, and overlapping ones merge into spans to remove.

Only words that occur in a phrase are indexed, as a run of others can't hold one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import freeing

#: A-Z in lower case; every other byte of ASCII but letters and digits parts words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile(rb"[^ ]+")
WINDOW = 10
SAMPLE = 8
#: Words of one index, from which on it ends with the document.
INDEX_WORDS = 1 << 20
#: Text of the benchmark that travels to every task; a larger one is searched in parts of about this size.
PHRASE_BYTES = 8 << 20
#: Ids of documents travel as text: pandas would read integers beside a null as floats.
SCHEMA = "row long, doc_id string, n_words long, spans array<struct<start:int,end:int>>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of `symbols` in the order of the suffixes that begin there; prefix doubling."""
    rank, step = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty_like(fresh)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == len(fresh) - 1 or step >= len(fresh):
            return order


class WaveletTree:
    """Ranks over a sequence of numbers below 2**bits: one bit vector for each bit, highest first."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each `value` stands before place `at`."""
        start = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = ((value >> bit) & 1).astype(bool)
            at = np.where(one, zeros + before[at], at - before[at])
            start = np.where(one, zeros + before[start], start - before[start])
        return at - start


class FMIndex:
    """Backward search over a sequence of symbols from 1 on; 0 ends the sequence."""

    def __init__(self, symbols: np.ndarray, sample: int = SAMPLE):
        text = np.append(symbols, 0)
        order = suffix_order(text)
        self.transform = text[order - 1]
        size = int(text.max()) + 1
        self.tree = WaveletTree(self.transform, max(1, size.bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        kept = order % sample == 0
        self.sampled = np.where(kept, order, -1)

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each row of `phrases`, which is filled up on the right."""
        known = phrases < len(self.first) - 1
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transform))
        for k in range(phrases.shape[1] - 1, -1, -1):
            on = np.flatnonzero((k < lengths) & (low < high))
            fits = known[on, k]
            high[on[~fits]] = low[on[~fits]]
            on = on[fits]
            symbol = phrases[on, k]
            low[on] = self.first[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.first[symbol] + self.tree.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to the nearest sampled one."""
        found, steps = np.empty_like(rows), np.zeros(len(rows), np.int64)
        at, left = rows.copy(), np.arange(len(rows))
        while len(left):
            place = self.sampled[at]
            done = place >= 0
            found[left[done]] = place[done] + steps[left[done]]
            left, at = left[~done], at[~done]
            symbol = self.transform[at]
            at = self.first[symbol] + self.tree.rank(symbol, at)
            steps[left] += 1
        return found


class Phrases:
    """Windows of the benchmark's items: `window` words in a row, or a shorter item as a whole. Each counts
    once, however many places and items have it."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int = WINDOW):
        self.symbol: dict[bytes, int] = {}
        rows, owners = [np.zeros((0, window), np.int32)], [np.zeros(0, np.int64)]
        for n, (_, text) in enumerate(items):
            ids = np.array([self.symbol.setdefault(w, len(self.symbol) + 2) for w in words_of(text)], np.int32)
            if 0 < len(ids) < window:
                ids = np.concatenate((ids, np.zeros(window - len(ids), np.int32)))
            if len(ids):
                rows.append(np.unique(np.lib.stride_tricks.sliding_window_view(ids, window), axis=0))
                owners.append(np.full(len(rows[-1]), n))
        self.rows, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.rows, axis=1)
        self.shortest = int(self.lengths.min(initial=window))
        self.ids = [item for item, _ in items]
        self.owners = np.concatenate(owners)[np.argsort(phrase.ravel(), kind="stable")]  # by phrase
        self.owned = np.concatenate(([0], np.cumsum(np.bincount(phrase.ravel(), minlength=len(self.rows)))))

    def items_of(self, phrases: np.ndarray) -> list[int]:
        """The ids of all items with one of `phrases`, sorted; an item without an id has none to name."""
        owners = {o for p in phrases.tolist() for o in self.owners[self.owned[p] : self.owned[p + 1]].tolist()}
        return sorted({self.ids[o] for o in owners} - {None})

    def find(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document number, first word and phrase number of every occurrence."""
        none = np.zeros(0, np.int64)
        sizes = np.array([len(d) for d in documents])
        ids = np.fromiter((self.symbol.get(w, 1) for d in documents for w in d), np.int64, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        # Runs of known words inside a document, long enough for a phrase; 1 parts them.
        cut = np.flatnonzero(np.diff(np.concatenate(([0], (ids > 1).astype(np.int8), [0]))))
        marks = np.unique(np.concatenate((cut, starts, [len(ids)])))
        begin, end = marks[:-1], marks[1:]
        long = (end - begin >= self.shortest) & (ids[np.minimum(begin, len(ids) - 1)] > 1 if len(ids) else False)
        begin, end = begin[long], end[long]
        if not len(begin) or not len(self.rows):
            return none, none, none
        length = end - begin + 1
        offset = np.cumsum(length) - length
        place = np.arange(int(length.sum())) + np.repeat(begin - offset, length)
        text = np.append(ids, 1)[place]
        text[offset + length - 1] = 1
        index = FMIndex(text)
        low, high = index.ranges(self.rows, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(low)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        at = place[index.locate(rows)]
        doc = np.searchsorted(starts, at, side="right") - 1
        return doc, at - starts[doc], phrase


def shipped_phrases(benchmark: DataFrame, window: int) -> list[Callable[[], Phrases]]:
    """Send the benchmark to the tasks, in parts of about PHRASE_BYTES, whose phrases they get by a call.

    A null text has no phrase.
    """
    texts = benchmark.select("item_id", "text").where("text is not null")
    parts = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PHRASE_BYTES))
    shipped = []
    for part in range(parts):
        items = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shipped.append(benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items]))
    return [partial(_read, items, window) for items in shipped]


def _read(items: Broadcast, window: int) -> Phrases:
    return Phrases(items.value, window)


def search(phrases: Phrases, texts: pd.Series, index_words: int = INDEX_WORDS) -> pd.DataFrame:
    """n_words, spans and items of each text; an index is built for about `index_words` words at a time."""
    results, words, size = [], [], 0
    for text in texts:
        words.append(words_of(text))
        size += len(words[-1])
        if size >= index_words:
            results.append(merged(phrases, words))
            words, size = [], 0
    return pd.concat([*results, merged(phrases, words)], ignore_index=True)


def merged(phrases: Phrases, words: list[list[bytes]]) -> pd.DataFrame:
    """Occurrences of phrases as spans that don't touch, and the items that they come from."""
    doc, at, phrase = phrases.find(words)
    order = np.lexsort((at, doc))
    doc, at, phrase = doc[order], at[order], phrase[order]
    cuts = np.searchsorted(doc, np.arange(len(words) + 1))
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    spans = [joined(zip(at[p].tolist(), (at[p] + phrases.lengths[phrase[p]]).tolist())) for p in parts]
    items = [phrases.items_of(np.unique(phrase[p])) for p in parts]
    return pd.DataFrame({"n_words": [len(w) for w in words], "spans": spans, "items": items})


def joined(spans: Iterable[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order of their starts, with those that overlap or touch made one."""
    found: list[dict[str, int]] = []
    for start, end in spans:
        if found and start <= found[-1]["end"]:
            found[-1]["end"] = max(end, found[-1]["end"])
        else:
            found.append({"start": start, "end": end})
    return found


def found_passages(rows: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """SCHEMA of every row (row, doc_id, text), whatever the size of the benchmark."""

    def finder(phrases: Callable[[], Phrases]):
        def find(batches):
            known = phrases()
            for batch in batches:
                yield search(known, batch["text"]).assign(row=batch["row"].to_numpy(), doc_id=batch["doc_id"].to_numpy())

        return rows.mapInPandas(freeing(find), SCHEMA)

    parts = [finder(p) for p in shipped_phrases(benchmark, window)]
    if len(parts) == 1:
        return parts[0]

    def join(batches):
        for batch in batches:
            batch["spans"] = [joined((s["start"], s["end"]) for s in spans) for spans in batch["spans"]]
            yield batch

    together = reduce(DataFrame.unionByName, parts).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return together.mapInPandas(join, SCHEMA)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every row of `documents` its doc_id, n_words, the spans of words to remove, and the items found.

    Spans are in word numbers, end exclusive. Null or wordless texts have none. Passages of an item
    without an item_id count, but no item is named for them.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = found_passages(rows, benchmark, window)
    return found.select(F.col("doc_id").cast("long"), "n_words", "spans", "items")


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`documents` with the benchmark's passages cut out of `text`; a text with no word left by that becomes null.

    A cut reaches from a passage's first word to its last; the rest of the text stays as it is.
    """
    parts = shipped_phrases(benchmark, window)

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = [p() for p in parts] if len(parts) == 1 else None
        for texts in batches:
            found = [search(p, texts)["spans"] for p in known or (p() for p in parts)]
            spans = [joined(sorted((s["start"], s["end"]) for part in row for s in part)) for row in zip(*found)]
            yield pd.Series([without(t, s) if s else t for t, s in zip(texts, spans)], dtype=object)

    return documents.withColumn("text", F.pandas_udf(freeing(cut), "string")(F.col("text")))


def without(text: str, spans: list[dict[str, int]]) -> str | None:
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.translate(WORD_BYTES))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    rest = b"".join([*kept, data[at:]]).decode()
    return rest if words_of(rest) else None
