"""Ids, counts and archives of tokens against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tierwise.llm import jobs, piece_counts, suffix_pieces, token_archive
from tierwise.llm.id_coder import decode_block, encode_block
from tierwise.llm.pretokens import PreTokens
from tierwise.llm.shared import shared_folder


def texts_of(spark, folder, odd_documents):
    return jobs.table(spark, folder, "documents").select("doc_id", "text").union(odd_documents.selectExpr("doc_id + 1000000", "text"))


def test_sentencepiece_ids_and_round_trip(spark, sf_medium, odd_documents, vocabularies):
    model = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    documents = texts_of(spark, sf_medium, odd_documents)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = suffix_pieces.encode_texts(documents, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id]), texts[r.doc_id][:60]
        assert r.decoded == texts[r.doc_id]


def test_small_memory_of_units(vocabularies):
    pieces = suffix_pieces.Pieces(os.path.join(vocabularies, "piece_bpe_32k.model"), keep=3)
    for text in ("one two three four five", "four five six", "one"):
        assert pieces.decode(pieces.encode([text])[0]) == text
        assert all(map(str.isascii, pieces.units))  # units of plain texts take one byte for each character


def test_token_counts(spark, sf_medium, odd_documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    documents = texts_of(spark, sf_medium, odd_documents)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in piece_counts.token_counts(documents, path).collect():
        assert r.n_bytes == len(texts[r.doc_id].encode())
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids), texts[r.doc_id][:60]


def test_pre_tokens_of_all_scripts(vocabularies):
    """Texts of any characters, made up at random, are counted by pre-token too."""
    known, rng = PreTokens(os.path.join(vocabularies, "byte_bpe_50k.json")), random.Random(1)
    some = "漢字中文हिन्दी🎉👩‍👩‍👧한국어ไทย  \n\t\u3000\xa0é e\u0301ab'll 12٣½!?.,"
    texts = ["漢字 हिन्दी 🎉🎉", *("".join(rng.choices(some, k=rng.randrange(1, 60))) for _ in range(2000))]
    texts += ["".join(chr(rng.choice((rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)))) for _ in range(40)) for _ in range(500)]
    for text in texts:
        assert "".join(known.pieces(text)) == text
    want = [len(e.ids) for e in known.library.encode_batch(texts, add_special_tokens=False)]
    assert piece_counts.count_texts(known, texts) == want


def test_small_memory_of_pre_tokens(vocabularies):
    known = PreTokens(os.path.join(vocabularies, "word_bpe_49k.json"), keep=3)
    for text in ("one two three four five", "four five six", "one"):
        assert np.frombuffer(known.encode([text])[0], "<u4").tolist() == known.library.encode(text).ids


def test_runs_between_blanks(vocabularies):
    """Texts made up at random, with special strings, odd blanks and letters that fold."""
    known, rng = PreTokens(os.path.join(vocabularies, "word_bpe_49k.json"), keep=500), random.Random(2)
    some = ["a", "Be", "É", "İ", " ", "  ", "\n", "'s", "12", ".", "\x1c", "\x85", "\xa0", "<|endoftext|>", "</w>", "ж", "中", "🙂", "\u0301"]
    texts = ["".join(rng.choices(some, k=rng.randrange(14))) for _ in range(3000)]
    found = [np.frombuffer(ids, "<u4").tolist() for n in range(0, 3000, 300) for ids in known.encode(texts[n : n + 300])]
    assert found == [e.ids for e in known.library.encode_batch(texts, add_special_tokens=False)]
    known.encode(["Well, well, said they."])
    assert {"well,", "said", "they."} <= known.runs.keys()


def test_archive_round_trip(spark, sf_medium, odd_documents, vocabularies):
    path, tokenizer = shared_folder(spark, "archive"), os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(tokenizer)
    documents = texts_of(spark, sf_medium, odd_documents)
    token_archive.write_archive(documents, path, tokenizer, end_id=1, block=50_000)
    found = {r.doc_id: r for r in token_archive.read_archive(spark, path).collect()}
    start = 0
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        got = found[r.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), r.doc_id
        start += len(ids)


def test_empty_tables(spark, no_documents, vocabularies):
    path = shared_folder(spark, "archive")
    token_archive.write_archive(no_documents, path, os.path.join(vocabularies, "word_bpe_49k.json"), end_id=1)
    assert token_archive.read_archive(spark, path).count() == 0
    assert piece_counts.token_counts(no_documents, os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("kind", ["random", "one id", "cycle", "skewed", "largest"])
@pytest.mark.parametrize("n", [0, 1, 255, 257, 70_001])
def test_coder_round_trip(kind, n):
    rng = np.random.default_rng(n)
    ids = {
        "random": lambda: rng.integers(0, 50_000, n),
        "one id": lambda: np.full(n, 7),
        "cycle": lambda: np.arange(n) % 17,
        "skewed": lambda: np.minimum(rng.zipf(1.3, n), 49_999),
        "largest": lambda: np.full(n, 49_999),
    }[kind]()
    assert (decode_block(encode_block(ids, 50_000)) == ids).all()


def test_damaged_block_is_noticed():
    block = bytearray(encode_block(np.arange(5000), 50_000))
    block[-900] ^= 255
    with pytest.raises(ValueError):
        decode_block(bytes(block))
