"""Pre-tokens of a `tokenizers` vocabulary file, each run through the library once.

Byte-level vocabularies never merge across pre-tokens, so a text's pieces are its
pre-tokens' pieces laid end to end. Words repeat; looking up a word that was seen before
is far cheaper than encoding it again.
"""

from __future__ import annotations

import functools
import re
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

#: Letters, digits and marks here are classed alike by every Unicode version in use; texts with
#: other characters are split by the library.
STABLE = re.compile("[\x00-˿Α-ΡΤ-ώА-я -⁯€]*")
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words that go to the library in one call.
TOGETHER = 4096
WORD_END = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def stable_pattern(pattern: str) -> re.Pattern:
    """`pattern` with its Unicode classes spelled out over STABLE, for the faster standard module."""
    chars = [c for c in map(chr, range(0x2100)) if STABLE.fullmatch(c)]
    kinds = {k: "".join(re.escape(c) for c in chars if regex.match(k, c)) for k in (r"\p{L}", r"\p{N}", r"\s")}
    spelled = pattern.replace(r"[^\s\p{L}\p{N}]", "[^" + "".join(kinds.values()) + "]").replace(r"\S", f"[^{kinds[r'\s']}]")
    for kind, members in kinds.items():
        spelled = spelled.replace(f"[{kind}]", f"[{members}]").replace(kind, f"[{members}]")
    return re.compile(spelled)


def folded(text: str) -> str:
    return unicodedata.normalize("NFC", text).lower()


class PreTokens:
    """Ids of whole texts, equal to `Tokenizer.encode(text, add_special_tokens=False).ids`.

    Handles the two splitting rules above, the second with lower-casing and white space
    folded; special strings inside a text become their ids, as is the library's default.
    At most `keep` pre-tokens, or those of one call, are remembered, and as many runs between blanks.
    """

    def __init__(self, path: str, keep: int = 300_000):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = self.library.get_added_tokens_decoder()
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in special.items()}
        self.cut = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.folds = self.library.normalizer is not None
        self.pattern = stable_pattern(WORD_END if self.folds else BYTE_LEVEL)
        self.single = Tokenizer.from_file(path)
        self.single.no_truncation()
        self.single.no_padding()
        self.single.encode_special_tokens = True
        self.single.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.keep, self.ids, self.runs = keep, {}, {}
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        vocabulary = self.library.get_vocab()
        #: For each id whether it ends a word; None if pieces don't tell.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool) if self.folds and suffix else None
        if self.ends is not None:
            self.ends[[n for piece, n in vocabulary.items() if piece.endswith(suffix)]] = True
        if self.folds:
            self.single.normalizer = normalizers.Sequence([])  # words are folded before they come here
            self.single.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), self.single.pre_tokenizer])

    def learn(self, words) -> None:
        """Encode the words not seen before, in one call."""
        fresh = [w for w in words if w not in self.ids]
        if fresh:
            if len(self.ids) + len(fresh) > self.keep:
                self.ids = {}
                fresh = list(words)
            for first in range(0, len(fresh), TOGETHER):
                some = fresh[first : first + TOGETHER]
                self.ids.update(zip(some, self.encoded(some)))

    def encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Where pieces tell a word's end, the library takes all words as one text."""
        if self.ends is not None:
            ids = np.array(self.single.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
            if len(ends) == len(words):
                joined = ids.tobytes()
                return [joined[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return [np.array(e.ids, "<u4").tobytes() for e in self.single.encode_batch_fast(words, add_special_tokens=False)]

    def pieces(self, text: str) -> list[str] | None:
        """Pre-tokens of a text without special strings; None if only the library can tell."""
        if not (text.isascii() or STABLE.fullmatch(text)):
            if self.folds:
                return None
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        if self.folds:
            text = folded(text)  # white space only parts pre-tokens here
        return self.pattern.findall(text)

    def parts(self, text: str):
        """The stretches between special strings, and those strings' own ids."""
        at = 0
        for m in self.cut.finditer(text):
            yield text[at : m.start()], self.special[m[0]]
            at = m.end()
        yield text[at:], b""

    def split(self, texts: list[str | None]) -> list[list[tuple[list[str], bytes]]]:
        """For each text its stretches: pre-tokens, all known from now on, and ids that follow them.

        A null text has no pre-tokens. Stretches that only the library can split come as ids.
        """
        found = []
        for text in texts:
            rows = []
            for part, special in self.parts(text or ""):
                words = self.pieces(part)
                if words is None:
                    rows.append(([], np.array(self.library.encode(part, add_special_tokens=False).ids, "<u4").tobytes() + special))
                else:
                    rows.append((words, special))
            found.append(rows)
        self.learn(set().union(*(words for rows in found for words, _ in rows)))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not self.folds:
            return self.encode_split(texts)
        # No pre-token crosses a blank, so what lies between blanks is split once and looked up from then on.
        plain = [self.is_plain(t) for t in texts]
        parted = [folded(t).split(" ") for t, p in zip(texts, plain) if p]
        wanted = set().union(*parted)
        fresh = wanted - self.runs.keys()
        if len(self.runs) + len(fresh) > self.keep:
            self.runs, fresh = {}, wanted
        words = {run: self.pattern.findall(run) for run in fresh}
        self.learn(set().union(*words.values()))
        self.runs.update((run, b"".join(map(self.ids.__getitem__, own))) for run, own in words.items())
        looked_up = (b"".join(map(self.runs.__getitem__, runs)) for runs in parted)
        others = iter(self.encode_split([t for t, p in zip(texts, plain) if not p]))
        return [next(looked_up) if p else next(others) for p in plain]

    def is_plain(self, text: str | None) -> bool:
        """Whether a text has no special strings and can be split without the library."""
        return bool(text) and bool(text.isascii() or STABLE.fullmatch(text)) and not self.cut.search(text)

    def encode_split(self, texts: list[str | None]) -> list[bytes]:
        """As encode, by looking up each pre-token of each text."""
        split = self.split(texts)
        known = self.ids
        return [b"".join([x for words, ids in rows for x in (*map(known.__getitem__, words), ids)]) for rows in split]


@functools.lru_cache(maxsize=1)
def pretokens_of(path: str) -> PreTokens:
    """The pre-tokens of a vocabulary file, read and learned once for all tasks of a Python worker."""
    return PreTokens(path)


def portions(texts, chars: int = 1 << 20):
    """Consecutive texts in lists of about `chars` characters, so that their pre-tokens fit in memory."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
