"""Encode and decode texts with a SentencePiece vocabulary by matching its pieces in a suffix array.

No piece of the vocabulary reaches across the blank before a word, so a text is a row of
units: blanks and the word that follows. A task joins the units it hasn't met into one text,
sorts the text's suffixes, and binary-searches every piece: its range of suffixes gives all
its occurrences. These are edges from one text position to another. Edges are sorted by
position and relaxed from left to right.

The vocabulary merges the best pair first, so the path wanted isn't that of the largest sum
of scores. It is the only path on which each two neighbouring pieces stay apart when their
joint text is merged; each position has one last piece, found from the positions before it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.shared import freeing

BLANK = "▁"
#: Units keep plain spaces: with BLANK in it, each letter of an ASCII word takes twice the room.
UNIT = re.compile(" *[^ ]+| +")
DEPTH = 16
#: Units of one suffix array; its edges take some hundred times the room of their text.
UNITS = 30_000
NEVER = float("-inf")
#: Ids travel as text: pandas would read integers beside a null as floats.
SCHEMA = "doc_id string, ids array<int>, decoded string"


class Pieces:
    """The vocabulary and the units met so far (at most `keep`, or one call's)."""

    def __init__(self, model: str, keep: int = 500_000):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        numbers = range(library.get_piece_size())
        self.text = [library.id_to_piece(n) for n in numbers]
        plain = [n for n in numbers if not (library.is_byte(n) or library.is_control(n) or library.is_unknown(n) or library.is_unused(n))]
        self.score = {self.text[n]: library.get_score(n) for n in plain}
        self.number = {self.text[n]: n for n in plain}
        self.sizes = np.array([len(t) for t in self.text])
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {n: bytes([b]) for b, n in enumerate(self.bytes)}
        single = sorted(p for p in self.number if len(p) == 1)
        # 0 parts units, 1 is any character without a piece of its own.
        self.code = np.ones(0x110000, np.int64)
        for n, char in enumerate(single):
            self.code[ord(char)] = n + 2
        self.code[ord(" ")] = self.code[ord(BLANK)]
        self.base = len(single) + 3
        usable = [p for p in self.number if len(p) <= DEPTH and all(self.code[ord(c)] > 1 for c in p)]
        if max(map(len, self.number)) > DEPTH or self.base**4 >= 1 << 62 or any(BLANK in p.lstrip(BLANK) for p in usable):
            raise ValueError("this vocabulary has pieces that are too long, too varied, or reach across words")
        self.pieces = np.array([self.number[p] for p in usable])
        self.lengths = np.array([len(p) for p in usable])
        codes = np.zeros((len(usable), DEPTH), np.int64)
        for row, p in zip(codes, usable):
            row[: len(p)] = [self.code[ord(c)] for c in p]
        after = np.where(np.arange(DEPTH) < self.lengths[:, None], codes, self.base - 1)
        self.least, self.most = self.packed(codes), self.packed(after)
        self.most[:, -1] += 1
        self.pairs, self.apart = np.array([-1]), np.array([False])
        self.keep, self.units = keep, {}

    def packed(self, codes: np.ndarray) -> np.ndarray:
        """Rows of DEPTH codes as four numbers that sort alike."""
        weights = self.base ** np.arange(3, -1, -1)
        return codes.reshape(len(codes), DEPTH // 4, 4) @ weights

    def stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """For each left * pieces + right: whether merging their joint text, best score first, leaves just these two."""
        distinct, which = np.unique(pairs, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, distinct), len(self.pairs) - 1)
        fresh = np.flatnonzero(self.pairs[at] != distinct)
        apart = self.apart[at]
        for n in fresh.tolist():
            apart[n] = self.merge_apart(self.text[distinct[n] // len(self.text)], self.text[distinct[n] % len(self.text)])
        if len(fresh):
            if len(self.pairs) + len(fresh) > 8 * self.keep:
                self.pairs, self.apart = self.pairs[:1], self.apart[:1]
            place = np.searchsorted(self.pairs, distinct[fresh])
            self.pairs = np.insert(self.pairs, place, distinct[fresh])
            self.apart = np.insert(self.apart, place, apart[fresh])
        return apart[which]

    def merge_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of left + right, best score first, ends with these two parts."""
        parts, border = [*left, *right], len(left) - 1
        scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while (best := max(scores)) > NEVER:
            at = scores.index(best)
            if at == border:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = self.score.get(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = self.score.get(parts[at] + parts[at + 1], NEVER)
        return len(parts) == 2

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every occurrence in `codes`."""
        padded = np.concatenate((codes, np.zeros(DEPTH, np.int64)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, 4)[: len(codes) + DEPTH - 3]
        four = np.concatenate((windows @ (self.base ** np.arange(3, -1, -1)), np.zeros(DEPTH, np.int64)))
        keys = np.stack([four[k : k + len(codes)] for k in range(0, DEPTH, 4)], 1)
        suffixes = np.lexsort(keys.T[::-1])
        keys = keys[suffixes]

        def bound(wanted: np.ndarray) -> np.ndarray:
            """Number of suffixes before each row of `wanted`."""
            low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(keys))
            for _ in range(len(keys).bit_length()):
                middle = (low + high) // 2
                have = keys[np.minimum(middle, len(keys) - 1)]
                less, same = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for k in range(keys.shape[1]):
                    less |= same & (have[:, k] < wanted[:, k])
                    same &= have[:, k] == wanted[:, k]
                on = low < high
                low, high = np.where(on & less, middle + 1, low), np.where(on & ~less, middle, high)
            return low

        first, last = bound(self.least), bound(self.most)
        count = last - first
        start = suffixes[np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        return start, np.repeat(self.lengths, count), np.repeat(self.pieces, count)

    def learn(self, units: list[str]) -> None:
        """Encode units and keep their ids."""
        text = "".join(u + "\0" for u in units)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(u) + 1 for u in units])
        begin = np.cumsum(sizes) - sizes
        codes = self.code[points]
        codes[begin + sizes - 1] = 0
        start, length, piece = self.edges(codes)
        other = np.flatnonzero(codes == 1)  # spelled in bytes
        start, length = np.concatenate((start, other)), np.concatenate((length, np.ones(len(other), np.int64)))
        piece = np.concatenate((piece, np.full(len(other), -1)))
        end = start + length
        inside = end - np.repeat(begin, sizes)[start]
        order = np.argsort(inside, kind="stable")
        start, piece, end, inside = start[order], piece[order], end[order], inside[order]
        # The last piece up to each position: -3 unknown, -2 a unit's beginning, -1 an unknown character.
        last = np.full(len(codes) + 1, -3)
        last[begin] = -2
        # A unit's last position is its separator's, so units don't touch.
        size = len(self.text)
        steps = np.flatnonzero(np.diff(inside, prepend=0, append=-1))
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            before, now = last[start[a:b]], piece[a:b]
            fits = before > -3
            both = np.flatnonzero((before >= 0) & (now >= 0))
            fits[both] = self.stay_apart(before[both] * size + now[both])
            last[end[a:b][fits]] = now[fits]
        self.units.update(zip(units, self.paths(points, last, begin, sizes - 1)))

    def paths(self, points: np.ndarray, last: np.ndarray, begin: np.ndarray, length: np.ndarray) -> list[bytes]:
        """The ids of each unit, from its last piece back to its first."""
        unit, at = np.arange(len(begin)), begin + length
        owners, found = [], []
        while len(unit):
            piece = last[at]
            if (piece < -1).any():
                raise ValueError("no path through a text")
            at = at - np.where(piece < 0, 1, self.sizes[piece])
            spelled = np.full((len(piece), 4), -1)
            spelled[:, 0] = piece
            for n in np.flatnonzero(piece < 0).tolist():  # a character without a piece: an id for each byte
                ids = [self.bytes[b] for b in chr(points[at[n]]).encode()]
                spelled[n, : len(ids)] = ids
            for column in spelled.T[::-1] if (piece < 0).any() else spelled.T[:1]:
                owners.append(unit[column >= 0])
                found.append(column[column >= 0])
            on = at > begin[unit]
            unit, at = unit[on], at[on]
        owner = np.concatenate(owners)[::-1]
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(found)[::-1][order].astype("<i4").tobytes()
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(begin)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, as the library gives them for a vocabulary without text normalisation."""
        split = [UNIT.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        wanted = set().union(*split)
        fresh = wanted - self.units.keys()
        if fresh and len(self.units) + len(fresh) > self.keep:
            self.units, fresh = {}, wanted
        fresh = list(fresh)
        for first in range(0, len(fresh), UNITS):
            self.learn(fresh[first : first + UNITS])
        return [np.frombuffer(b"".join(map(self.units.__getitem__, units)), "<i4") for units in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that aren't valid UTF-8 become U+FFFD."""
        if not hasattr(self, "spelled"):
            self.spelled = [self.byte_of.get(n, t.replace(BLANK, " ").encode()) for n, t in enumerate(self.text)]
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_texts(documents: DataFrame, model: str, chars: int = 1 << 19) -> DataFrame:
    """doc_id, ids and decoded (the text that the ids stand for) of every row; null counts as empty.

    `model` is the path of a vocabulary file that every executor can read.
    """

    def encode(batches):
        pieces = Pieces(model)
        for batch in batches:
            part = (batch["text"].str.len().fillna(0).cumsum() // chars).to_numpy()
            for _, some in batch.groupby(part, sort=True):
                ids = pieces.encode(some["text"].where(some["text"].notna(), None).tolist())
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": ids, "decoded": [pieces.decode(i) for i in ids]})

    encoded = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(freeing(encode), SCHEMA)
    return encoded.withColumn("doc_id", F.col("doc_id").cast("long"))
