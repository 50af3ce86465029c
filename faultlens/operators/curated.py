"""Curated failure table: one row per failure_id, merged batch by batch.

The table has a folder for each ``day`` (UTC date of ``occurred_at``).  A batch is merged by
failure_id: a new id is inserted, and a stored row is replaced only by a copy that arrived
earlier, so merging a batch twice changes nothing and the order of batches doesn't matter.
Only the days that a batch touches are rewritten; of the others, only the ids are read.

New day folders stand beside the old ones until one small record puts them in force.  A merge
that is stopped before leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_day
from ..sources.tables import FAILURES_SCHEMA
from .snapshots import last_commit, write_commit
from .versions import load_list, read_folders, save_list, write_folders

CURATED_SCHEMA = T.StructType([*FAILURES_SCHEMA.fields, T.StructField("day", T.DateType())])


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """All rows in force; none before the first merge."""
    done = last_commit(spark, table)
    return read_folders(spark, list(load_list(spark, done["snapshot"]).values()) if done else [], CURATED_SCHEMA)


def _first_copies(rows: DataFrame) -> DataFrame:
    """One row per failure_id, the copy that arrived first; one without the time counts as the last.

    Whole copies are compared, so the arrival time is shuffled once and not with each column.
    """
    arrived = F.coalesce("ingested_at", F.lit("9999-12-31").cast("timestamp")).alias("arrived")
    rest = [c for c in CURATED_SCHEMA.names if c != "failure_id"]
    return rows.groupBy("failure_id").agg(F.min(F.struct(arrived, *rest)).alias("first")).select("failure_id", *(f"first.{c}" for c in rest))


def merge_batch(batch: DataFrame, table: str) -> None:
    """Merge one batch of failure rows into the curated table at ``table``.

    The batch is read three times: its ids, its days and, once, its whole rows.
    """
    spark = batch.sparkSession
    rows = batch.select(*FAILURES_SCHEMA.names, utc_day(F.col("occurred_at")).alias("day"))
    done = last_commit(spark, table)
    folders = load_list(spark, done["snapshot"]) if done else {}
    # An earlier copy may name another day, so the days that hold the batch's ids count too.
    held = read_folders(spark, list(folders.values()), CURATED_SCHEMA).join(rows.select("failure_id"), "failure_id", "left_semi")
    days = {r["day"] for r in rows.select("day").union(held.select("day")).select(F.col("day").cast("string")).distinct().collect()}
    if not days:
        return
    stored = read_folders(spark, [folder for day, folder in folders.items() if day in days], CURATED_SCHEMA)
    merged = _first_copies(stored.unionByName(rows))
    kept = {day: folder for day, folder in folders.items() if day not in days}
    new = save_list(spark, kept | write_folders(merged, F.col("day"), table), table)
    write_commit(spark, table, done["range_index"] + 1 if done else 0, new)


def arrival_batches(failures: DataFrame) -> list[DataFrame]:
    """Cut the failure table into batches by calendar month of ``ingested_at``.

    A row without ``ingested_at`` has no place in the order of arrival and is an error.
    """
    arrived = F.col("ingested_at")
    months = [r[0] for r in failures.select(F.date_trunc("month", arrived)).distinct().collect()]
    if None in months:
        raise ValueError("some failures have no ingested_at; quarantine them before the merge")
    return [failures.where((arrived >= F.lit(m)) & (arrived < F.lit(m) + F.expr("INTERVAL 1 MONTH"))) for m in sorted(months)]


def merge_in_arrival_batches(failures: DataFrame, table: str) -> None:
    """Merge the whole failure table into ``table`` month by month, in arrival order."""
    for batch in arrival_batches(failures):
        merge_batch(batch, table)
