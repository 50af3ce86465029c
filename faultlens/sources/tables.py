"""Typed readers for the CI failure and user-service tables.

Every reader accepts either a catalog table name (``db.table``) or a file
path, checks that each declared column exists, and casts the columns to their
declared types with ``try_cast`` so that an unreadable value becomes null
instead of failing the job.  Extra source columns are dropped, which also lets
the Parquet scan prune them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("failure_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("repository", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("failure_stage", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("cpu_usage_pct", T.DoubleType()),
        T.StructField("memory_usage_mb", T.DoubleType()),
        T.StructField("ci_tool", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

LOG_CHUNKS_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("error_chunk", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

FAULT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("failure_type", T.StringType()),
        T.StructField("target_files", T.ArrayType(T.StringType())),
        T.StructField("mutation_prompt", T.StringType()),
        T.StructField("pipeline_stage_override", T.StringType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

USER_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("raw_id", T.StringType()),
    ]
)

USER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

CI_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("repository", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
    ]
)

TYPE_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("failure_type", T.StringType()),
    ]
)

RERUN_CHUNKS_SCHEMA = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("error_chunk", T.StringType()),
    ]
)

_FILE_FORMATS = {
    ".parquet": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".csv": "csv",
    ".orc": "orc",
}


def _looks_like_path(source: str) -> bool:
    return "/" in source or "\\" in source or any(source.endswith(s) for s in _FILE_FORMATS)


def load_source(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    """Load ``source`` as a table name or as a file path.

    The format of a path comes from ``fmt`` or from its extension and defaults
    to Parquet.  CSV is read with the options that keep multi-line, quoted
    excerpts in one row.
    """
    if not _looks_like_path(source):
        return spark.read.table(source)
    if fmt is None:
        fmt = next((f for s, f in _FILE_FORMATS.items() if source.rstrip("/").endswith(s)), "parquet")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"')
    return reader.load(source)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns only, cast with try_cast.

    A declared column that the source lacks is an error, never a silent null
    column.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"source lacks declared columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = df.schema[field.name] if field.name in df.columns else None
        c = F.col(field.name)
        if src is None or src.dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_typed(spark: SparkSession, source: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    return conform_schema(load_source(spark, source, fmt), schema)


def read_failures(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    """The CI failure table with its 13 declared columns, every row kept."""
    return read_typed(spark, source, FAILURES_SCHEMA, fmt)


def read_log_chunks(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    """The log-excerpt table with its five declared columns, texts unchanged."""
    return read_typed(spark, source, LOG_CHUNKS_SCHEMA, fmt)


def read_fault_catalog(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, FAULT_CATALOG_SCHEMA, fmt)


def read_users(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, USERS_SCHEMA, fmt)


def read_user_changes(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, USER_CHANGES_SCHEMA, fmt)


def read_user_payloads(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, USER_PAYLOADS_SCHEMA, fmt)


def read_ci_runs(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, CI_RUNS_SCHEMA, fmt)


def read_type_aliases(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, TYPE_ALIASES_SCHEMA, fmt)


def read_rerun_chunks(spark: SparkSession, source: str, fmt: str | None = None) -> DataFrame:
    return read_typed(spark, source, RERUN_CHUNKS_SCHEMA, fmt)


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet file for table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
