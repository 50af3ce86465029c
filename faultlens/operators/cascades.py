"""Errors that spread from one repository to another within hours.

The source of a failure is the latest earlier failure with the same error elsewhere.  Time is cut
into spans as long as the limit; a span and the one before it hold everything that matters to a
failure, so even an error that strikes all the time is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failure_cascades(distinct: DataFrame, limit_hours: int = 6) -> DataFrame:
    """Pairs of a source repository and one that it reached, with failures, errors and mean delay.

    Errors are equal if the first lines of their messages are.  Of repositories that failed at
    the same time, the first by name is the source.
    """
    limit = limit_hours * 3_600_000_000
    error = F.substring_index("error_message", "\n", 1).alias("error")
    known = distinct.where("error_message IS NOT NULL").select(error, F.unix_micros("occurred_at").alias("at"), "repository")
    events = known.groupBy("error", "at", "repository").agg(F.count(F.lit(1)).alias("n"))

    # Two repositories of each moment are enough: one of them is not the failure's own.
    moments = events.groupBy("error", "at").agg(F.slice(F.array_sort(F.collect_set("repository")), 1, 2).alias("repositories"))
    own = F.floor(F.col("at") / limit)
    moments = moments.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("span"))
    order = Window.partitionBy("error", "span").orderBy("at")
    moment = F.struct("at", "repositories")
    before = F.lag(moment).over(order)
    # Within a series of moments of one repository alone, the moment before the series is what counts.
    alone = F.size("repositories") == 1
    goes_on = F.coalesce(alone & (before["repositories"] == F.col("repositories")), F.lit(False))
    series = moments.select("*", before.alias("last"), goes_on.alias("goes_on"))
    start = F.last(F.when(~F.col("goes_on"), F.struct(F.col("last").alias("moment"))), ignorenulls=True)
    series = series.withColumn("outside", start.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))["moment"])
    series = series.withColumn("earlier", F.lag("outside").over(order)).where("span = own").select("error", "at", "last", "earlier")

    def elsewhere(found: str) -> Column:
        """When and where the moment ``found`` had a failure outside the event's repository."""
        other = F.filter(F.col(f"{found}.repositories"), lambda r: r != F.col("repository"))
        return F.when(F.size(other) > 0, F.struct(F.col(f"{found}.at").alias("at"), F.get(other, F.lit(0)).alias("repository")))

    traced = events.join(series, ["error", "at"]).withColumn("source", F.coalesce(elsewhere("last"), elsewhere("earlier")))
    delay = F.col("at") - F.col("source.at")
    return (
        traced.where(delay <= limit)
        .groupBy(F.col("source.repository").alias("source_repository"), "repository")
        .agg(
            F.sum("n").alias("failure_count"),
            F.count_distinct("error").alias("error_count"),
            (F.sum(delay * F.col("n")) / F.sum("n") / 1e6).alias("mean_delay_seconds"),
        )
    )
