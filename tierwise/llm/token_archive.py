"""Write documents as compressed token ids in ascending doc_id order, and read them back.

The archive is a Parquet folder. A row is a block of whole documents: their ids, their
token counts and the range-coded stream of all their tokens (see id_coder). Spark's
committer writes it, so a lost executor leaves no half-written block, and any store that
Spark reaches can hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm.id_coder import decode_block, encode_block
from tierwise.llm.pretokens import portions, pretokens_of

#: A block ends with the document that brings it to this many tokens.
BLOCK = 1 << 20
SCHEMA = "part int, block int, doc_ids array<long>, lengths array<int>, tokens binary"


def write_archive(documents: DataFrame, path: str, tokenizer: str, end_id: int, block: int = BLOCK) -> None:
    """Encode `text` of every row, append `end_id` and write the blocks. A null text is its end id alone.

    Rows are dealt out by ranges of doc_id; rows that repeat a doc_id stay together. A row of
    a hot doc_id takes a task no further than one block of memory.
    """

    def encode(batches):
        known = pretokens_of(tokenizer)
        vocabulary = max(known.library.get_vocab_size(), end_id + 1)
        end, number = np.array([end_id], "<u4").tobytes(), 0
        part, docs, streams, size = 0, [], [], 0

        def packed():
            ids = np.frombuffer(b"".join(streams), "<u4")
            row = {"part": part, "block": number, "doc_ids": docs, "lengths": [len(s) // 4 for s in streams]}
            return pd.DataFrame([row | {"tokens": encode_block(ids, vocabulary)}])

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            doc_ids = iter(batch["doc_id"])
            for some in portions(batch["text"].where(batch["text"].notna(), None)):
                for stream in known.encode(some):
                    doc = next(doc_ids)
                    docs.append(None if pd.isna(doc) else int(doc))
                    streams.append(stream + end)
                    size += len(stream) // 4 + 1
                    if size >= block:
                        yield packed()
                        number, docs, streams, size = number + 1, [], [], 0
        if docs:
            yield packed()

    ranged = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # ids travel as text: pandas would read integers beside a null as floats
    ranged = ranged.withColumn("doc_id", F.col("doc_id").cast("string"))
    coded = ranged.withColumn("part", F.spark_partition_id()).mapInPandas(encode, SCHEMA)
    coded.write.option("compression", "zstd").parquet(path)


def block_starts(blocks: DataFrame) -> DataFrame:
    """part, block, start: how many tokens all blocks before it hold. Reads the counts only."""
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each partition written
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    offsets = parts.select("part", before.alias("before"))
    return sizes.withColumn("inside", inside).join(offsets, "part").select("part", "block", (F.col("before") + F.col("inside")).alias("start"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the archive: doc_id, start, n_tokens, ids_crc32.

    `start` is the number of tokens of all documents before it. Blocks are decoded and
    checked one at a time; a damaged one raises ValueError.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths, np.int64)
                ends = np.cumsum(lengths)
                ids = memoryview(decode_block(row.tokens)).cast("B")
                yield pd.DataFrame(
                    {
                        "doc_id": row.doc_ids,
                        "start": row.start + ends - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())],
                    }
                )

    placed = blocks.join(block_starts(blocks), ["part", "block"]).withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    read = placed.mapInPandas(decode, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.col("doc_id").cast("long"))
