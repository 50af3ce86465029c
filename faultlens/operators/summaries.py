"""Daily failure summaries that can be merged, so that no range of days needs the failures again.

A summary holds, per failure type, a count and three sketches of bounded size: one of the
repositories, and one each of the CPU and memory values.  Days are stored in folders of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_day
from .failures import count_rows
from .snapshots import last_commit, write_commit
from .versions import load_list, read_folders, save_list, write_folders

SUMMARIES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("failure_count", T.LongType()),
        T.StructField("repositories", T.BinaryType()),
        T.StructField("cpu", T.BinaryType()),
        T.StructField("memory", T.BinaryType()),
    ]
)
#: Distinct counts are within 1 % in two of three cases, and within 3 % in nearly all.
REPOSITORY_BITS = 14
#: Percentiles are within half a point of their rank in nearly all cases.
VALUES_KEPT = 800


def summarise_days(distinct: DataFrame) -> DataFrame:
    """One summary per day and failure type."""

    def values(column: str) -> Column:
        return F.when(F.count(column) > 0, F.kll_sketch_agg_double(column, F.lit(VALUES_KEPT)))

    return distinct.groupBy(utc_day(F.col("occurred_at")).alias("day"), "failure_type").agg(
        count_rows().alias("failure_count"),
        F.hll_sketch_agg("repository", F.lit(REPOSITORY_BITS)).alias("repositories"),
        values("cpu_usage_pct").alias("cpu"),
        values("memory_usage_mb").alias("memory"),
    )


def store_summaries(distinct: DataFrame, table: str) -> None:
    """Summarise the days of ``distinct``, which must be complete, and replace only these days in ``table``."""
    spark = distinct.sparkSession
    done = last_commit(spark, table)
    folders = load_list(spark, done["snapshot"]) if done else {}
    folders |= write_folders(summarise_days(distinct), F.col("day"), table)
    write_commit(spark, table, done["range_index"] + 1 if done else 0, save_list(spark, folders, table))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    done = last_commit(spark, table)
    return read_folders(spark, list(load_list(spark, done["snapshot"]).values()) if done else [], SUMMARIES)


def merged_figures(summaries: DataFrame, *groups: str) -> DataFrame:
    """Failures, distinct repositories and 95th percentiles of all summaries in each group."""

    def percentile(column: str) -> Column:
        return F.when(F.count(column) > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double(column, F.lit(VALUES_KEPT)), F.lit(0.95)))

    return summaries.groupBy(*groups).agg(
        F.sum("failure_count").alias("failure_count"),
        F.hll_sketch_estimate(F.hll_union_agg("repositories")).cast("double").alias("repository_estimate"),
        percentile("cpu").alias("cpu_p95"),
        percentile("memory").alias("memory_p95"),
    )


def daily_failure_summaries(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each day and failure type, the figures of the ``days`` days that end with it."""
    ends = summaries.select(F.col("day").alias("end"), F.col("failure_type").alias("type"))
    each = summaries.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    wanted = each.join(ends, (each["end"] == ends["end"]) & each["failure_type"].eqNullSafe(ends["type"]), "left_semi")
    return merged_figures(wanted, "end", "failure_type").withColumnRenamed("end", "day")
