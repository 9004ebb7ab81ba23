"""A context-mixing range coder for token ids, run on many lanes at once with numpy.

A block's ids are cut into lanes of equal length. At each step every lane codes one id, and
all lanes share one model, which starts afresh with each block:

- order 2 and order 1 predict the id that last followed the same two, or one, ids;
- order 0 holds the frequencies of the block's ids so far.

The three share the code space by weights learned from how often predictions of the same
standing were right. The decoder makes the same steps, so both see the same model. A block
carries its length and a CRC-32 of its ids and is decoded without any other block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEAD = struct.Struct("<4sIIII")
MAGIC = b"TIDS"
LANES = 4096
STEPS = 256
ORDER0_BITS, WEIGHT_BITS = 18, 8
TOTAL_BITS = ORDER0_BITS + WEIGHT_BITS
U = np.uint64
TOP, BOTTOM = U(1 << 48), U(1 << 32)
PAIR_BITS = 18
#: Steps after which frequencies and weights are worked out anew, and from the last on, how often.
RENEW_AT, RENEW_EVERY = frozenset((1, 2, 4, 8, 12)), 16


class Model:
    def __init__(self, lanes: int, vocabulary: int):
        self.size = vocabulary
        # The last id to follow, times 4, plus its standing: 0 none yet, 1 to 3 by times right in a row.
        self.after1 = np.zeros(vocabulary + 1, np.int64)
        self.after2 = np.zeros(1 << PAIR_BITS, np.int64)
        self.last1 = self.last2 = np.full(lanes, vocabulary)
        self.counts = np.zeros(vocabulary, np.int64)
        self.tries, self.right1, self.right2 = np.full(16, 4.0), np.full(16, 1.0), np.full(16, 2.0)
        self.seen: list[tuple[np.ndarray, ...]] = []
        self.step = 0
        self.renew()

    def renew(self) -> None:
        """Order-0 shares of 2**18, at least 1 each, and weights of the predictions of 2**8."""
        if self.seen:
            ids, state, hit1, hit2 = (np.concatenate(x) for x in zip(*self.seen))
            self.counts += np.bincount(ids, minlength=self.size)
            self.tries += np.bincount(state, minlength=16)
            self.right1 += np.bincount(state[hit1], minlength=16)
            self.right2 += np.bincount(state[hit2], minlength=16)
            self.seen = []
        free = (1 << ORDER0_BITS) - self.size
        share = 1 + self.counts * free // max(1, int(self.counts.sum()))
        share[int(share.argmax())] += (1 << ORDER0_BITS) - int(share.sum())
        self.share = share.astype(U)
        self.below = np.concatenate(([0], np.cumsum(share)[:-1])).astype(U)
        self.owner = np.repeat(np.arange(self.size), share)
        room = (1 << WEIGHT_BITS) - 4
        state = np.arange(16)
        self.weight1 = np.where(state % 4 > 0, 1 + room * self.right1 // self.tries, 0).astype(np.int64)
        self.weight2 = np.where(state // 4 > 0, 1 + room * self.right2 // self.tries, 0).astype(np.int64)

    def predict(self) -> tuple[np.ndarray, ...]:
        """The ids of order 1 and 2 and the weights of order 0, 1 and 2 of each lane."""
        self.pair = (self.last2 * 40503 + self.last1 * 9973) & ((1 << PAIR_BITS) - 1)
        a, b = self.after1[self.last1], self.after2[self.pair]
        self.state = (b & 3) * 4 + (a & 3)
        self.guess1, self.guess2 = np.where(a & 3, a >> 2, -1), np.where(b & 3, b >> 2, -1)
        self.standing1, self.standing2 = a & 3, b & 3
        w1, w2 = self.weight1[self.state], self.weight2[self.state]
        return self.guess1, self.guess2, ((1 << WEIGHT_BITS) - w1 - w2).astype(U), w1.astype(U), w2.astype(U)

    def learn(self, ids: np.ndarray, hit1: np.ndarray, hit2: np.ndarray) -> None:
        self.seen.append((ids, self.state, hit1, hit2))
        same1 = np.minimum(self.standing1 + 1, 3)
        self.after1[self.last1] = ids * 4 + np.where(ids == self.guess1, same1, 1)
        self.after2[self.pair] = ids * 4 + np.where(hit2, np.minimum(self.standing2 + 1, 3), 1)
        self.last2, self.last1 = self.last1, ids
        self.step += 1
        if self.step in RENEW_AT or self.step % RENEW_EVERY == 0:
            self.renew()


def shape(n: int) -> tuple[int, int]:
    """Lanes and steps of a block of n ids."""
    lanes = max(1, min(LANES, -(-n // STEPS)))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """`ids` (each below `vocabulary`, which is at most 2**17) as one block."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes, steps = shape(len(ids))
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    low, span = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
    words, owners = [], []
    model = Model(lanes, vocabulary)
    for t in range(steps if len(ids) else 0):
        x = grid[t]
        guess1, guess2, w0, w1, w2 = model.predict()
        hit2 = x == guess2
        hit1 = (x == guess1) & ~hit2
        start, size = model.below[x] * w0, model.share[x] * w0
        first = w0 << U(ORDER0_BITS)
        np.copyto(start, first, where=hit1)
        np.copyto(size, w1 << U(ORDER0_BITS), where=hit1)
        np.copyto(start, first + (w1 << U(ORDER0_BITS)), where=hit2)
        np.copyto(size, w2 << U(ORDER0_BITS), where=hit2)
        unit = span >> U(TOTAL_BITS)
        low += unit * start
        span = unit * size
        lane = np.flatnonzero(((low ^ (low + span)) < TOP) | (span < BOTTOM))
        while len(lane):
            a, b = low[lane], span[lane]
            b = np.where((a ^ (a + b)) < TOP, b, (~a + U(1)) & (BOTTOM - U(1)))
            words.append((a >> U(48)).astype("<u2"))
            owners.append(lane.astype(np.uint16))
            low[lane], span[lane] = a, b = a << U(16), b << U(16)
            lane = lane[((a ^ (a + b)) < TOP) | (b < BOTTOM)]
        model.learn(x, hit1, hit2)
    if len(ids):
        end = low + (BOTTOM - U(1))
        for shift in (48, 32):
            words.append((end >> U(shift)).astype("<u2"))
            owners.append(np.arange(lanes, dtype=np.uint16))
    owner = np.concatenate([np.zeros(0, np.uint16), *owners])
    word = np.concatenate([np.zeros(0, "<u2"), *words])[np.argsort(owner, kind="stable")]
    lengths = np.bincount(owner, minlength=lanes).astype("<u2")
    return HEAD.pack(MAGIC, len(ids), lanes, vocabulary, zlib.crc32(ids)) + lengths.tobytes() + word.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; ValueError if they don't fit its checksum."""
    magic, n, lanes, vocabulary, check = HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    steps = -(-n // lanes)
    lengths = np.frombuffer(block, "<u2", lanes, HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u2", offset=HEAD.size + 2 * lanes).astype(U)
    words = np.concatenate([words, np.zeros(4, U)])
    end = np.cumsum(lengths)
    at = end - lengths
    out = np.zeros((steps, lanes), "<u4")
    low, span, code = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U), np.zeros(lanes, U)

    def following(lane: np.ndarray) -> np.ndarray:
        place = at[lane]
        at[lane] = place + 1
        return np.where(place < end[lane], words[np.minimum(place, len(words) - 1)], U(0))

    every = np.arange(lanes)
    for _ in range(4 if n else 0):
        code = (code << U(16)) | following(every)
    model = Model(lanes, vocabulary)
    last = U((1 << TOTAL_BITS) - 1)
    for t in range(steps):
        guess1, guess2, w0, w1, w2 = model.predict()
        unit = span >> U(TOTAL_BITS)
        value = np.minimum((code - low) // unit, last)
        first = w0 << U(ORDER0_BITS)
        second = first + (w1 << U(ORDER0_BITS))
        hit2 = value >= second
        hit1 = (value >= first) & ~hit2
        x = model.owner[np.minimum(value // w0, U((1 << ORDER0_BITS) - 1)).astype(np.int64)]
        start, size = model.below[x] * w0, model.share[x] * w0
        np.copyto(x, guess1, where=hit1)
        np.copyto(x, guess2, where=hit2)
        np.copyto(start, first, where=hit1)
        np.copyto(size, w1 << U(ORDER0_BITS), where=hit1)
        np.copyto(start, second, where=hit2)
        np.copyto(size, w2 << U(ORDER0_BITS), where=hit2)
        out[t] = x
        low += unit * start
        span = unit * size
        lane = np.flatnonzero(((low ^ (low + span)) < TOP) | (span < BOTTOM))
        while len(lane):
            a, b = low[lane], span[lane]
            b = np.where((a ^ (a + b)) < TOP, b, (~a + U(1)) & (BOTTOM - U(1)))
            low[lane], span[lane] = a, b = a << U(16), b << U(16)
            code[lane] = (code[lane] << U(16)) | following(lane)
            lane = lane[((a ^ (a + b)) < TOP) | (b < BOTTOM)]
        model.learn(x, hit1, hit2)
    ids = np.ascontiguousarray(out.T).reshape(-1)[:n]
    if zlib.crc32(ids) != check:
        raise ValueError("a block of token ids is damaged")
    return ids
