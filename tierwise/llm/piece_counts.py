"""Count the tokens of each text without making its token ids.

Each task counts the pieces of every distinct pre-token once, joins those counts to the
documents' pre-token frequencies and sums. Nothing is shuffled, and no group of equal
texts or words can outgrow a task.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.pretokens import PreTokens, portions, pretokens_of

#: Ids travel as text: pandas would read integers beside a null as floats.
SCHEMA = "doc_id string, n_bytes long, n_tokens long"


def count_texts(known: PreTokens, texts: list[str | None]) -> list[int]:
    split = known.split(texts)
    pieces = known.ids
    return [
        sum(sum(n * len(pieces[w]) for w, n in Counter(words).items()) + len(ids) for words, ids in rows) // 4
        for rows in split
    ]


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; a null text has none of either.

    `tokenizer` is the path of a byte-level vocabulary file that every executor can read.
    """

    def count(batches):
        known = pretokens_of(tokenizer)
        for batch in batches:
            texts = batch["text"].where(batch["text"].notna(), None)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len((t or "").encode()) for t in texts],
                    "n_tokens": [n for some in portions(texts) for n in count_texts(known, some)],
                }
            )

    counted = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, SCHEMA)
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))
