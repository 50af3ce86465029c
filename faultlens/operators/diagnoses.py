"""Likely causes of failed runs, from earlier runs that failed with the same error.

What came before a run is counted in two parts: the hours before its own, from one row per error
and hour, and the earlier runs within the hour.  So an error that a third of all runs show is
spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_hour_start
from ..session import stored
from .failures import count_if, count_rows
from .templates import signed_failures


def lead_failures(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Each failed run with the signature and type of its first failure that has a message."""
    first = F.min(F.struct("occurred_at", "failure_id", "signature", "failure_type"))
    leads = signed_failures(failures).groupBy("run_id").agg(first.alias("lead")).select("run_id", "lead.signature", "lead.failure_type")
    return runs.where("outcome = 'failure'").select("run_id", "started_at").join(leads, "run_id")


def run_diagnoses(runs: DataFrame, failures: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each failed run, the catalogued type most frequent among earlier runs with its error.

    The catalog has one row per type, so its types can be columns.
    """
    types = sorted(r["failure_type"] for r in catalog.select("failure_type").collect())
    leads = stored(lead_failures(runs, failures).withColumn("hour", utc_hour_start(F.col("started_at"))), "lead-failures")
    counted = {"past_runs": count_rows()} | {f"type_{k}": count_if(F.col("failure_type") == name) for k, name in enumerate(types)}

    hours = Window.partitionBy("signature").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = leads.groupBy("signature", "hour").agg(*(n.alias(c) for c, n in counted.items()))
    before = hourly.select("signature", "hour", *(F.coalesce(F.sum(c).over(hours), F.lit(0)).alias(f"{c}_before") for c in counted))
    micros = Window.partitionBy("signature", "hour").orderBy(F.unix_micros("started_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = leads.select("run_id", "signature", "hour", *(n.over(micros).alias(c) for c, n in counted.items()))
    past = within.join(before, ["signature", "hour"]).withColumns({c: F.col(c) + F.col(f"{c}_before") for c in counted})

    # The first of equally frequent types by name has the greatest place.
    votes = [F.struct(F.col(f"type_{k}").alias("runs"), F.lit(-k).alias("place"), F.lit(name).alias("type")) for k, name in enumerate(types)]
    best = F.array_max(F.filter(F.array(*votes), lambda v: v["runs"] > 0)) if votes else F.lit(None).cast("struct<runs:long,place:int,type:string>")
    likely = past.select("run_id", "signature", "past_runs", best.alias("best"))
    named = likely.select("run_id", "signature", "past_runs", F.col("best.type").alias("likely_type"), F.coalesce("best.runs", F.lit(0)).cast("long").alias("type_runs"))
    files = catalog.select(F.col("failure_type").alias("likely_type"), "target_files")
    return named.join(files, "likely_type", "left").select("run_id", "signature", "past_runs", "likely_type", "type_runs", "target_files")
