"""A corpus pipeline: from raw documents to shards of clean, mixed training text.

Each stage works on what the stage before has kept.  ``run`` applies them in order; every
stage's result is written to the shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.llm.decontamination import clean_documents
from faultlens.llm.mixing import mix_documents, mix_levels
from faultlens.llm.near_duplicates import first_of_each_group
from faultlens.llm.quality_rules import good_documents
from faultlens.llm.sharding import shard_documents
from faultlens.llm.storage import stored

SHARDS = 8
#: Share of the tokens in the mix; documents of scarce languages and sources are repeated to fill it.
BUDGET_SHARE = 0.9


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take languages and sources in equal weights, with one row for each use of a document."""
    document = F.struct(*(f"`{c}`" for c in docs.columns)).alias("document")
    mixed = mix_documents(docs.select(document, "doc_id", "text", "lang", "source"), mix_levels(), BUDGET_SHARE)
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
