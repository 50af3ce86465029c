"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faultlens.session import job_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder once and return it as read from there.

    This cuts the lineage: later steps read the files instead of repeating the work, also
    after an executor is lost.
    """
    spark = table.sparkSession
    path = job_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
