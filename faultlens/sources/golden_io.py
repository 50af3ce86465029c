"""JSON Lines sink and reader for the golden fault list.

The writer produces one part file in a folder it replaces.  Spark's output
committer moves files into place only when the job commits, so a stopped
write leaves no half-written part file beside old ones, and a rerun replaces
everything.  ``repartition(1)`` (not ``coalesce(1)``) keeps the upstream
stages parallel and narrows only the final write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GOLDEN_SCHEMA = T.StructType(
    [
        T.StructField("fault_id", T.StringType()),
        T.StructField("fault_category", T.StringType()),
        T.StructField("pipeline_stage", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("occurrence_count", T.LongType()),
        T.StructField("target_files", T.ArrayType(T.StringType())),
        T.StructField("mutation_prompt", T.StringType()),
        T.StructField("original_error_sample", T.StringType()),
        T.StructField("source_dataset", T.StringType()),
    ]
)


def write_json(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Replace ``path`` with one JSON Lines file of ``df``'s rows."""
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(order_by)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_golden(df: DataFrame, path: str) -> int:
    """Write the golden rows and return how many the written file holds.

    The count is taken from the committed file itself, which holds one row
    per profile, so the report is what a reader will see.
    """
    write_json(df, path, order_by="fault_id")
    return read_golden(df.sparkSession, path).count()


def read_golden(spark: SparkSession, path: str) -> DataFrame:
    """Read a golden folder with the fixed schema; a folder without data fails.

    Only part files count as data: Spark skips names starting with '_' or
    '.', so a folder holding just a success marker has no input files and is
    an error, not an empty table.
    """
    df = spark.read.schema(GOLDEN_SCHEMA).option("mode", "PERMISSIVE").json(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"golden folder {path} holds no data file")
    return df
