"""Failure profiles: group CI failures by type, stage and severity.

One ``groupBy().agg()`` computes every measure, so Spark plans a single
partial (map-side) aggregation followed by one small shuffle on the three
keys.  The number of profiles is bounded by the number of distinct key
triples, never by the number of failure rows, which is what makes the ranking
window below safe to run without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_KEYS = ("failure_type", "failure_stage", "severity")


def profile_aggregates() -> list[Column]:
    """Count, means and sorted distinct sets of one profile group."""
    return [
        F.count(F.lit(1)).alias("occurrence_count"),
        F.avg("cpu_usage_pct").alias("avg_cpu"),
        F.avg("memory_usage_mb").alias("avg_memory"),
        F.sort_array(F.collect_set("ci_tool")).alias("ci_tools"),
        F.sort_array(F.collect_set("language")).alias("languages"),
    ]


def aggregate_profiles(failures: DataFrame) -> DataFrame:
    """One row per (type, stage, severity); null keys form groups of their own."""
    return failures.groupBy(*PROFILE_KEYS).agg(*profile_aggregates())


def profile_order() -> list[Column]:
    """Most frequent first; ties broken by the keys, ascending, nulls first."""
    return [F.col("occurrence_count").desc()] + [F.col(k).asc_nulls_first() for k in PROFILE_KEYS]


def rank_profiles(profiles: DataFrame, rank_col: str = "profile_rank") -> DataFrame:
    """Number profiles 1..N in profile order.

    The window has no partition key on purpose: its input is the aggregated
    profile table, whose size is the number of distinct key triples.
    """
    w = Window.orderBy(*profile_order())
    return profiles.withColumn(rank_col, F.row_number().over(w).cast("long"))


def fault_profiles(failures: DataFrame) -> DataFrame:
    """Ranked failure profiles with all five measures."""
    return rank_profiles(aggregate_profiles(failures)).select(
        *PROFILE_KEYS,
        "occurrence_count",
        "avg_cpu",
        "avg_memory",
        "ci_tools",
        "languages",
        "profile_rank",
    )
