"""Analytics over the log-excerpt table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import drop_empty_chunks


def is_usable(text: str = "error_chunk") -> Column:
    c = F.col(text)
    return c.isNotNull() & (c != F.lit(""))


def log_keyword_counts(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("keywords").agg(
        F.count(F.lit(1)).cast("long").alias("chunk_count"),
        F.count(F.when(is_usable(), F.lit(1))).cast("long").alias("usable_count"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )


def log_category_language_counts(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("category", "language").agg(
        F.count(F.lit(1)).cast("long").alias("chunk_count"),
        F.count(F.when(is_usable(), F.lit(1))).cast("long").alias("usable_count"),
        F.count_distinct(F.when(is_usable(), F.col("error_chunk"))).cast("long").alias("distinct_texts"),
    )


def duplicate_log_excerpts(chunks: DataFrame) -> DataFrame:
    """Texts held by two or more chunks, compared exactly, with their ids.

    Texts are first counted by their SHA-256, so only repeated ones are shuffled.
    """
    texts = drop_empty_chunks(chunks.select("chunk_id", "error_chunk")).withColumn("digest", F.sha2("error_chunk", 256))
    repeated = texts.groupBy("digest").agg(F.count(F.lit(1)).cast("long").alias("copy_count")).where("copy_count >= 2")
    groups = texts.join(repeated, "digest").groupBy("digest", "copy_count").agg(
        F.first("error_chunk").alias("error_chunk"),
        F.sort_array(F.collect_list("chunk_id")).alias("chunk_ids"),
    )
    return groups.select("error_chunk", "copy_count", "chunk_ids")


def log_chunk_length_stats(chunks: DataFrame) -> DataFrame:
    """Excerpt lengths in code points and lines per category.

    ``char_length`` counts code points; lines are one plus the line feeds,
    counted as the length lost when they are removed.
    """
    text = F.col("error_chunk")
    chars = F.char_length(text)
    lines = F.lit(1) + chars - F.char_length(F.regexp_replace(text, "\n", ""))
    return (
        chunks.filter(text.isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).cast("long").alias("chunk_count"),
            F.min(chars).cast("long").alias("min_chars"),
            F.max(chars).cast("long").alias("max_chars"),
            F.avg(chars).alias("avg_chars"),
            F.avg(lines).alias("avg_lines"),
        )
    )
