"""The corpus jobs over whole tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm import (
    chat_format,
    decontamination,
    license_scan,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
    warc,
    whitening,
)

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % similarity of three-word shingles."""
    groups = near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text signals and the quality verdict of every document."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that leaks into it."""
    found = decontamination.with_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.edits")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of 80 % of the corpus tokens with equal weights for languages and sources, up to 4 epochs each."""
    mixed = mixing.mix_documents(_table(spark, folder, "documents"), mixing.mix_levels(), budget_share=0.8)
    return mixed.select("doc_id", "lang", "source", "mix_tokens", "mix_copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    rows = sharding.shard_table(_table(spark, folder, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that doesn't begin a longer one, rendered as training text."""
    return chat_format.format_chats(_table(spark, folder, "conversations"))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return warc.archive_round_trip(_table(spark, folder, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 16 whitened components of every usable embedding, one row for each."""
    whitened = whitening.whiten(_table(spark, folder, "embeddings"), components=16)
    each = whitened.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.element_at("explained", F.col("at") + 1).alias("explained"),
        "identity_error",
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    files = os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files)[0].withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, by exact phrases and by their usual notices."""
    scanned = license_scan.scan_licenses(_table(spark, folder, "documents"))
    labels = F.concat("phrases.label", "notices.label")
    return scanned.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.at").cast("long").alias("first_word"),
        F.array_max("phrases.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )
