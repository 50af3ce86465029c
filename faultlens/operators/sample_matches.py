"""Log excerpts that resemble the error messages of a failure type.

Messages and excerpts are compared by the cosine of their word counts, weighted so that words
found in few excerpts count most.  Words are runs of ASCII letters, whatever their case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _words(text: Column) -> Column:
    return F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z]+"), F.lit(0)))


def _term_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    words = texts.select(key, _words(F.col(text)).alias("word"))
    return words.groupBy(key, F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def _norms(weighted: DataFrame, key: str, name: str) -> DataFrame:
    return weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias(name))


def fault_sample_matches(
    distinct: DataFrame, chunks: DataFrame, catalog: DataFrame, top: int = 10, max_chars: int = 300
) -> DataFrame:
    """The ``top`` excerpts most like the messages of each catalogued failure type.

    Equal excerpts count once, under their smallest id.  Excerpts that share no word with a
    type aren't listed for it.  The ranking keeps ``top`` rows per type in every task before
    anything is shuffled by type.
    """
    firsts = chunks.groupBy(F.sha2("error_chunk", 256)).agg(F.min("chunk_id").alias("chunk_id"))
    excerpts = _term_counts(chunks.join(firsts.select("chunk_id"), "chunk_id", "left_semi"), "chunk_id", "error_chunk")
    held = excerpts.agg(F.count_distinct("chunk_id")).scalar()
    rarity = excerpts.groupBy("word").agg(F.log1p(held / F.count(F.lit(1))).alias("rarity"))

    known = distinct.join(catalog.select("failure_type"), "failure_type", "left_semi")
    weight = (F.col("n") * F.col("rarity")).alias("weight")
    types = _term_counts(known, "failure_type", "error_message").join(rarity, "word").select("failure_type", "word", weight)
    excerpts = excerpts.join(rarity, "word").select("chunk_id", "word", weight)

    both = excerpts.join(types.withColumnRenamed("weight", "type_weight"), "word")
    products = both.groupBy("failure_type", "chunk_id").agg(F.sum(F.col("weight") * F.col("type_weight")).alias("product"))
    cosine = F.col("product") / (F.col("type_norm") * F.col("chunk_norm"))
    alike = (
        products.join(_norms(types, "failure_type", "type_norm"), "failure_type")
        .join(_norms(excerpts, "chunk_id", "chunk_norm"), "chunk_id")
        .select("failure_type", "chunk_id", F.round(cosine, 6).alias("similarity"))
        .where("similarity > 0")
    )
    order = Window.partitionBy("failure_type").orderBy(F.desc("similarity"), "chunk_id")
    best = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    samples = chunks.select("chunk_id", F.substring("error_chunk", 1, max_chars).alias("error_sample"))
    return best.join(samples, "chunk_id").select(
        "failure_type", F.col("rank").cast("long").alias("rank"), "chunk_id", "similarity", "error_sample"
    )
