"""One job for each operator over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import (
    chat_log, cross_polytope, fm_index, jaccard_join, page_text, phrase_tries, piece_counts, secret_ledger,
    string_kernel, suffix_pieces, token_archive, virtual_slots,
)
from tierwise.llm.shared import shared_folder

SHARDS = 40
TOKEN_LIMIT = 512
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, their places, and a digest of the base kinds' places."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    ledger = shared_folder(spark, "secret-ledger")
    secret_ledger.update_ledger(documents, ledger)
    found = secret_ledger.findings(documents, ledger)
    base = [r.kind for r in (secret_ledger.ASSIGN, secret_ledger.ACCESS, secret_ledger.HEX)]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in base]
    in_base = F.filter("spans", lambda s: s["kind"].isin(base))
    digest = F.sha2(secret_ledger.span_list(in_base).cast("binary"), 256)
    spans = secret_ledger.span_list(F.col("spans"))
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans.alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose vec_id is divisible by 20."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return cross_polytope.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = string_kernel.learn_languages(documents.where(~held_out))
    found = string_kernel.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = page_text.extract_pages(table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    return suffix_pieces.encode_texts(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 40 with near equal bytes, and its place in the shard."""
    text = F.coalesce("text", F.lit(""))
    records = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    records = records.withColumn("virtual_slot", virtual_slots.slot_of(F.col("doc_id"), F.col("text_crc32")))
    return virtual_slots.place(records, shared_folder(spark, "slot-map"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("row").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = piece_counts.token_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more of their 3-word shingles."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"), width=3, per_cent=90)


def token_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a compressed token archive and describe each as read back from it."""
    path = shared_folder(spark, "token-archive")
    token_archive.write_archive(table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), END_ID)
    return token_archive.read_archive(spark, path)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark, and the items they come from."""
    found = fm_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words attract each other most."""
    return phrase_tries.collocations(table(spark, folder, "documents"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Every conversation as one training text, described as read back from it.

    `conversations` holds a row for each message, in the order of `turn` (nulls first); rows with
    the same turn keep their order. Each enters the log as one event.
    """
    message = F.struct("turn", F.monotonically_increasing_id().alias("row"))
    delta = [F.lit(0).alias("seq"), F.lit(chat_log.DELTA).alias("kind")]
    events = conversations.select("conv_id", message.alias("message"), *delta, "role", "text")
    texts = chat_log.training_texts(chat_log.final_messages(events))
    read = texts.select("conv_id", chat_log.formatted(F.col("segments")).alias("text"), F.filter("segments", lambda s: s["loss"]).alias("learned"))
    read = read.withColumn("turns", chat_log.turns_of(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("learned", lambda s: chat_log.unescaped(s["text"])), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
