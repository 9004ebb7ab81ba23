"""Rows that every text operator must take: see `odd_texts`."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and multilingual texts, made up for the tests."""
    return [
        None, "", " ", "\n\t\r\x0b\x0c", "a", "one two", "one two", "One TWO three", "one two three", "\x00\x1c\x85\xa0x",
        "ΣΑΣ İstanbul 漢字 हिन्दी 🎉🎉 é é", "<|endoftext|>a<|endoftext|> <|startoftext|>", "word " * 30_000, "x" * 5_000,
        "_ - , .", "a　b a_b a-b", " " * 45 + "z",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts, with a column whose name clashes with those that operators make."""
    rows = [(n, t, "en", "s", n) for n, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCUMENTS.replace("source", "spans"))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def sf_medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
