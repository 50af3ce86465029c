"""Error-excerpt pool: real log excerpts that golden faults carry as samples.

The pool takes the first ``limit`` usable excerpts by ``chunk_id`` (a top-k,
planned by Spark as ``TakeOrderedAndProject``: every partition keeps its own
best ``limit`` rows and only those reach the final merge), then keeps one
sample per keyword tag: the text of the tag's latest excerpt at the position
of its earliest one.  Both happen with built-in aggregates, so no row order
has to survive a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USED_COLUMNS = ("chunk_id", "language", "keywords", "error_chunk", "category")


def drop_empty_chunks(chunks: DataFrame, text_col: str = "error_chunk") -> DataFrame:
    """Keep excerpts that are neither null nor ''; white space alone stays."""
    c = F.col(text_col)
    return chunks.filter(c.isNotNull() & (c != F.lit("")))


def usable_log_chunks(chunks: DataFrame) -> DataFrame:
    """Every chunk with a non-empty excerpt, projected to the columns the ETL uses."""
    return drop_empty_chunks(chunks.select(*USED_COLUMNS))


def default_keywords(col: str = "keywords") -> Column:
    """Null keyword tags become '', so null and empty tags share one entry."""
    return F.coalesce(F.col(col), F.lit(""))


def truncate_code_points(col: str | Column, max_chars: int) -> Column:
    """First ``max_chars`` code points (Spark's substring counts code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, max_chars)


def limit_samples(chunks: DataFrame, n: int, order_col: str = "chunk_id") -> DataFrame:
    """The first ``n`` rows by ``order_col``, planned as a distributed top-k."""
    return chunks.orderBy(F.col(order_col).asc()).limit(n)


def samples_by_keyword(kept: DataFrame, max_chars: int, order_col: str = "chunk_id") -> DataFrame:
    """One row per keyword tag: the latest text, first/last position and count.

    ``max_by`` picks the text of the row with the highest order value, which
    is unique, so the choice does not depend on scan or shuffle order.
    """
    return (
        kept.withColumn("keywords", default_keywords())
        .groupBy("keywords")
        .agg(
            truncate_code_points(F.max_by("error_chunk", order_col), max_chars).alias("sample"),
            F.min(order_col).alias("first_chunk_id"),
            F.max(order_col).alias("last_chunk_id"),
            F.count(F.lit(1)).alias("chunk_count"),
        )
    )


def error_sample_pool(chunks: DataFrame, limit: int = 200, max_chars: int = 300) -> DataFrame:
    """Ordered pool: slot 0..P-1 by first appearance, one row per keyword tag.

    The slot window runs without a partition key because its input holds at
    most ``limit`` rows.
    """
    kept = limit_samples(drop_empty_chunks(chunks.select("chunk_id", "keywords", "error_chunk")), limit)
    pool = samples_by_keyword(kept, max_chars)
    w = Window.orderBy(F.col("first_chunk_id").asc())
    return pool.select(
        (F.row_number().over(w) - 1).cast("long").alias("slot"),
        "keywords",
        "sample",
        "first_chunk_id",
    )


def keyword_samples_full(chunks: DataFrame, max_chars: int = 300) -> DataFrame:
    """One sample per keyword tag over all usable excerpts, not only the first 200."""
    kept = drop_empty_chunks(chunks.select("chunk_id", "keywords", "error_chunk"))
    return samples_by_keyword(kept, max_chars).select(
        "keywords", "sample", "first_chunk_id", "last_chunk_id", "chunk_count"
    )
