"""Exact percentiles of large groups.

All values are counted, put in order over many tasks and stored.  The sums of these ranges tell
in which one a rank lies, so only that range is read again.  No task ever holds all values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def exact_percentiles(rows: DataFrame, group: str, columns: list[str], shares: list[float]) -> DataFrame:
    """``group``, ``column``, ``n`` and ``share`` with the ``value`` at position ceil(share * n), from 1.

    Null values don't count; a group without values has no rows.  A null group is one like any other.
    """
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns)))
    counts = rows.select(F.col(group).alias("group"), each.alias("v")).select("group", "v.*").where("value IS NOT NULL").groupBy("group", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = stored(counts.repartitionByRange("column", "group", "value").withColumn("part", F.spark_partition_id()), "ordered-values")

    series = Window.partitionBy("group", "column")
    sums = ordered.groupBy("group", "column", "part").agg(F.sum("n").alias("part_n"))
    until = F.sum("part_n").over(series.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks = sums.select("*", (until - F.col("part_n")).alias("before"), F.sum("part_n").over(series).alias("total"))
    ranks = ranks.withColumn("share", F.explode(F.array(*map(F.lit, shares)))).withColumn("rank", F.ceil(F.col("share") * F.col("total")))
    ranks = ranks.where("rank > before AND rank <= before + part_n")

    same = F.col("o.group").eqNullSafe(F.col("r.group")) & (F.col("o.column") == F.col("r.column")) & (F.col("o.part") == F.col("r.part"))
    inside = ordered.alias("o").join(ranks.alias("r"), same).select("o.*", "share", "rank", "before", "total")
    reached = F.sum("n").over(Window.partitionBy("group", "column", "part", "share").orderBy("value")) + F.col("before")
    found = inside.withColumn("reached", reached).where("reached >= rank").groupBy("group", "column", "share", "total").agg(F.min("value").alias("value"))
    return found.select(F.col("group").alias(group), "column", F.col("total").alias("n"), "share", "value")
