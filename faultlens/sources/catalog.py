"""The fault catalog: one recipe per catalogued failure type.

A recipe names the files a fault injection edits (in order), an instruction
text that is copied to outputs as opaque data, and the stage the recipe aims
at.  The catalog is a small dimension table supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import FAULT_CATALOG_SCHEMA

def make_fault_catalog(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    """The catalog as a DataFrame, made from ``entries``.

    These are (failure_type, target_files, pipeline_stage_override,
    mutation_prompt) tuples.
    """
    rows = [(t, list(files), prompt, stage) for t, files, stage, prompt in entries]
    return check_fault_catalog(spark.createDataFrame(rows, FAULT_CATALOG_SCHEMA))


def check_fault_catalog(catalog: DataFrame) -> DataFrame:
    """Return the catalog unchanged, failing the job on a repeated or null key.

    The check is a filter in the plan (``raise_error`` over a per-key count),
    so it costs no extra job and fires whatever columns are read, also in a
    plain count.
    """
    per_key = Window.partitionBy("failure_type")
    bad = F.col("failure_type").isNull() | (F.count(F.lit(1)).over(per_key) > 1)
    message = F.concat(F.lit("fault catalog: repeated or null failure_type "), F.coalesce("failure_type", F.lit("NULL")))
    checked = catalog.withColumn("_bad", bad).where(F.when(F.col("_bad"), F.raise_error(message).cast("boolean")).otherwise(True))
    return checked.select("failure_type", "target_files", "mutation_prompt", "pipeline_stage_override")
