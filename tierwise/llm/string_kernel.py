"""Tell the language of texts with a string kernel.

Two texts are as alike as the share of character n-grams, of one to three characters, that
occur in both (presence, not counts, over the blended spectrum). Kernel ridge regression,
one language against the rest, is fitted on all labelled texts by their likeness to landmark
texts (Nyström): as the kernel is an inner product of presence vectors, landmarks and ridge
weights fold into one matrix, and a batch of texts is scored by a product of its presence rows
with that matrix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.shared import freeing

#: Columns that n-grams are hashed into, as a power of two. Characters of every script are told apart.
BITS = 18
#: Odd multipliers for the characters of an n-gram, the last one first.
FACTORS = np.array((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), np.uint32)
#: Landmark texts of each language. They bound what the driver reads; the fit is on all texts.
LANDMARKS = 60
#: Texts that are scored together, and cells of the largest matrix made for it.
BATCH, CELLS = 256, 1 << 22
#: Characters of a text from which on marking its n-grams is cheaper than sorting them.
LONG = 1 << 16
RIDGE = 1e-2
UNKNOWN = "und"
#: Texts of some length in a language that wasn't learned score below this, those in a learned one above.
UNLIKE = 0.4
#: One in so many held-out texts doesn't count for the least score.
STRAY = 1000
SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # column of n-grams x language

    def scores(self, texts: list[str]) -> np.ndarray:
        """One row of one-versus-rest scores for each text, near 1 for its language and -1 for others.

        The share of n-grams that no landmark holds is taken off, so that other scripts score low too.
        """
        rows = [present(t) for t in texts]
        sizes = np.array([len(r) for r in rows])
        starts = np.cumsum(sizes) - sizes
        found = self.weights[np.concatenate(rows)]
        strange = np.add.reduceat(found[:, 0] == 0, starts, dtype=np.int64) / sizes
        return np.add.reduceat(found, starts) / np.sqrt(sizes)[:, None] - strange[:, None]


def present(text: str) -> np.ndarray:
    """Columns of the n-grams that occur in a text, whole and in lower case."""
    c = np.frombuffer(text.lower().encode("utf-32-le"), "<u4") + np.uint32(1)
    grams, found = c * FACTORS[0], []
    shift, flags = np.uint32(32 - BITS), np.zeros(1 << BITS if len(c) > LONG else 0, bool)
    for n in range(3):
        if n:
            grams = grams[1:] + c[:-n] * FACTORS[n]
        if len(flags):
            flags[grams >> shift] = True
        else:
            found.append(grams >> shift)
    if len(flags):
        return np.flatnonzero(flags)
    found = np.sort(np.concatenate(found))
    return found[np.flatnonzero(np.diff(found, prepend=np.uint32(1 << BITS)))].astype(np.int64)


class Landmarks:
    """A few texts of each language, to which all others are likened."""

    def __init__(self, rows: list[tuple[str, str]]):
        self.languages = sorted({lang for lang, _ in rows})
        grams = [present(text) for _, text in rows]
        # Columns only for n-grams that occur in a landmark; the last one stands for all others.
        self.used = np.unique(np.concatenate(grams))
        self.column = np.full(1 << BITS, len(self.used))
        self.column[self.used] = np.arange(len(self.used))
        self.roots = np.sqrt([len(g) for g in grams])
        self.held = self.flags(grams)[:, :-1].T.copy()

    def flags(self, grams: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(grams), len(self.used) + 1), np.float32)
        for row, own in zip(rows, grams):
            row[self.column[own]] = 1
        return rows

    def kernel(self, texts: list[str]) -> np.ndarray:
        """How alike each text and each landmark are. N-grams in common are counted exactly."""
        found, step = [], max(1, CELLS // len(self.used))
        for k in range(0, len(texts), step):
            grams = [present(t) for t in texts[k : k + step]]
            common = self.flags(grams)[:, :-1] @ self.held
            found.append(common / np.outer(np.sqrt([len(g) for g in grams]), self.roots))
        return np.concatenate(found)

    def sums(self, langs: list[str], texts: list[str], number: dict[str, int]) -> np.ndarray:
        """What these texts add to the sums that `model` needs: a row for each landmark.

        Each language counts alike, however many texts it has: `number` tells how many.
        """
        kernel = self.kernel(texts)
        target = np.where(np.array(langs, object)[:, None] == np.array(self.languages, object), 1.0, -1.0)
        weight = np.array([1 / number[lang] for lang in langs])[:, None]
        return (weight * kernel).T @ np.hstack((kernel, target))

    def model(self, sums: np.ndarray) -> Model:
        """Ridge regression from the sums over all texts."""
        size = len(self.roots)
        value, vector = np.linalg.eigh((self.held.T @ self.held) / np.outer(self.roots, self.roots))
        keep = value > 1e-6 * value[-1]
        root = vector[:, keep] / np.sqrt(value[keep])
        ridge = root.T @ sums[:, :size] @ root + RIDGE * np.eye(root.shape[1])
        ridge_weights = root @ np.linalg.solve(ridge, root.T @ sums[:, size:])
        weights = np.zeros((1 << BITS, len(self.languages)), np.float32)
        weights[self.used] = self.held @ (ridge_weights / self.roots[:, None])
        return Model(self.languages, weights)


def fit(rows: list[tuple[str, str]], landmarks: int = LANDMARKS) -> Model:
    """Fit on (language, text) pairs; texts are not empty. The first `landmarks` of each language are landmarks."""
    number: Counter = Counter()
    chosen = []
    for lang, text in rows:
        if number[lang] < landmarks:
            chosen.append((lang, text))
        number[lang] += 1
    known = Landmarks(chosen)
    return known.model(known.sums([lang for lang, _ in rows], [text for _, text in rows], number))


def usable_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where("lang is not null and text is not null and text rlike '\\\\p{L}'")


def landmark_rows(usable: DataFrame, per_language: int = LANDMARKS) -> list[tuple[str, str]]:
    """(lang, text) of at most `per_language` rows of each language, picked by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    ids = [r.doc_id for r in picked.select("doc_id").collect()]
    # again at most so many: a picked doc_id may stand for any number of rows
    again = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    chosen = F.col("doc_id").isin([i for i in ids if i is not None]) | F.col("doc_id").isNull()
    rows = usable.where(chosen).select("lang", "text", "doc_id").withColumn("n", F.row_number().over(again))
    found = rows.where(F.col("n") <= per_language).collect()
    return [(r.lang, r.text) for r in sorted(found, key=lambda r: (r.lang, str(r.doc_id), r.text))]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify(documents: DataFrame, model: Model | None, batch: int = BATCH) -> DataFrame:
    """`documents` with lang_pred and score (0 to 1) added to every row, from its text alone.

    `und` with score 0 if the text is null or has no letter, or if there was nothing to learn from.
    Columns of these names are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shipped.value
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        texts = texts.tolist()
        usable = [n for n, t in enumerate(texts) if known and has_letter(t)]
        for k in range(0, len(usable), batch):
            some = usable[k : k + batch]
            found = known.scores([texts[n] for n in some])
            lang[some] = np.array(known.languages, object)[found.argmax(1)]
            score[some] = np.clip((found.max(1) + 1) / 2, 0, 1)
        return pd.DataFrame({"lang_pred": lang, "score": score})

    def predict_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(predict, batches)

    found = F.pandas_udf(freeing(predict_all), SCHEMA)(F.col("text"))
    return documents.withColumn("_found", found).withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def learn_languages(labelled: DataFrame) -> Model | None:
    """Fit on every row of `labelled` (doc_id, text, lang) with a language and a letter; None if there is none.

    Tasks add up the sums of their texts, so the driver reads the landmarks and one matrix, whatever the number of texts.
    """
    usable = usable_rows(labelled)
    number = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not number:
        return None
    known = Landmarks(landmark_rows(usable))
    shipped = labelled.sparkSession.sparkContext.broadcast(known)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for k in range(0, len(batch), BATCH):
                some = batch.iloc[k : k + BATCH]
                own = shipped.value.sums(some["lang"].tolist(), some["text"].tolist(), number)
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"part": TaskContext.get().partitionId(), "landmark": range(len(total)), "sums": list(total)})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        # in the order of the parts, so that rounding is the same each time
        total = np.sum(group.sort_values("part")["sums"].tolist(), axis=0)
        return pd.DataFrame({"landmark": group["landmark"].iloc[:1], "sums": [total]})

    parts = usable.select("lang", "text").mapInPandas(freeing(add), "part int, landmark int, sums array<double>")
    rows = parts.groupBy("landmark").applyInPandas(join, "landmark int, sums array<double>").collect()
    return known.model(np.array([r.sums for r in sorted(rows, key=lambda r: r.landmark)]))


def learn_with_limits(labelled: DataFrame) -> tuple[Model | None, list[float]]:
    """As learn_languages, but with a quarter of the texts held out to set `least_scores`."""
    usable = usable_rows(labelled)
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 3
    # A language whose few texts all fall into that quarter is learned from them.
    few = [r.lang for r in usable.groupBy("lang").agg(F.bool_and(held_out).alias("all")).where("all").collect()]
    held_out &= ~F.col("lang").isin(few)
    model = learn_languages(usable.where(~held_out))
    return model, least_scores(model, usable.where(held_out)) if model else [0.0]


def least_scores(model: Model, held_out: DataFrame) -> list[float]:
    """Scores that texts in a learned language exceed: the n-th is for 2**n characters up to twice as many.

    UNLIKE, or less where the beginnings of held-out texts, cut to that length, score little:
    short texts tell less. One in STRAY of them may score less still, as some are labelled wrongly.
    The last one holds for all longer texts.
    """
    shipped = held_out.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            texts = batch["text"].tolist()
            for n in range(max(map(len, texts), default=0).bit_length()):
                cut = [text[: 1 << n] for text in texts if len(text) >= 1 << n and has_letter(text[: 1 << n])]
                for k in range(0, len(cut), BATCH):
                    best = (shipped.value.scores(cut[k : k + BATCH]).max(1) + 1) / 2
                    found.update((n, int(x)) for x in np.floor(1000 * np.clip(best, 0, 1)))
        yield pd.DataFrame([(n, score, times) for (n, score), times in found.items()], columns=["n", "score", "times"])

    counted = held_out.select("text").mapInPandas(freeing(count), "n int, score int, times long")
    scores: dict[int, list[tuple[int, int]]] = {}
    for r in counted.groupBy("n", "score").agg(F.sum("times").alias("times")).collect():
        scores.setdefault(r.n, []).append((r.score, r.times))
    limits = []
    for n in range(1 + max(scores, default=-1)):
        stray, least = sum(times for _, times in scores.get(n, [])) // STRAY, 0.0
        for score, times in sorted(scores.get(n, [])):
            least, stray = score / 1000, stray - times
            if stray < 0:
                break
        # Twice as far below a half, as other texts may score less than all held-out ones.
        limits.append(max(0.0, min(UNLIKE, 2 * least - 0.5)))
    return limits or [0.0]
