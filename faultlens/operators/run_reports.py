"""Reports on failed pipeline runs, kept current while runs and failures arrive in any order.

The state holds three kinds of rows in folders of neighbouring ids: the earliest copy of every
failure by run id, when it was ingested and its run by failure id, and the failed runs.  A batch rewrites only the
folders that it touches, and the reports of their runs.  A failure whose earliest copy arrives
late and names another run moves there.  One small record puts all new folders in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .failures import count_rows
from .snapshots import last_commit, write_commit
from .versions import load_list, read_folders, save_list, write_folders

FOLDER_BITS = 18
COPIES = "failure_id long, run_id long, occurred_at timestamp, ingested_at timestamp, failure_type string, error_message string"
PLACES = "failure_id long, ingested_at timestamp, run_id long, occurred_at timestamp, failure_type string"
RUNS = "run_id long, repository string, commit_sha string, started_at timestamp"
REPORTS = f"{RUNS}, failure_count long, failure_types array<string>, first_error string"


def earliest_copies(failures: DataFrame) -> DataFrame:
    """What a report needs of each failure, from the copy that was ingested first."""
    rest = ("ingested_at", "run_id", "occurred_at", "failure_type", "error_message")
    firsts = failures.groupBy("failure_id").agg(F.min(F.struct(*rest)).alias("copy")).select("failure_id", "copy.*")
    return firsts.select("failure_id", "run_id", "occurred_at", "ingested_at", "failure_type", "error_message")


def run_reports(failed_runs: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per failed run with failures: their number, their types and the first one's message."""
    first = F.min(F.struct("occurred_at", "failure_id", "error_message"))
    types = F.array_sort(F.collect_set("failure_type"))
    found = copies.groupBy("run_id").agg(count_rows().alias("failure_count"), types.alias("failure_types"), first.alias("first"))
    joined = failed_runs.join(found, "run_id")
    return joined.select("run_id", "repository", "commit_sha", "started_at", "failure_count", "failure_types", F.col("first.error_message").alias("first_error"))


def _part(id_column: str) -> Column:
    return F.shiftright(id_column, FOLDER_BITS).cast("string")


def _parts(ids: DataFrame) -> set[str]:
    """The folders that hold these ids."""
    return {r[0] for r in ids.select(_part(ids.columns[0])).distinct().collect()}


def merge_arrivals(runs: DataFrame, failures: DataFrame, state: str, index: int) -> None:
    """Merge newly arrived runs and failures into ``state`` and commit them as number ``index``."""
    spark = runs.sparkSession
    done = last_commit(spark, state)
    folders = load_list(spark, done["snapshot"]) if done else {}

    def taken(kind: str, parts: set[str], schema: str) -> DataFrame:
        """The rows in force in these folders, which are then no longer in force."""
        return read_folders(spark, [folders.pop(f"{kind}-{p}") for p in sorted(parts) if f"{kind}-{p}" in folders], schema)

    def written(kind: str, rows: DataFrame, id_column: str, schema: str) -> DataFrame:
        new = write_folders(rows, F.concat(F.lit(f"{kind}-"), _part(id_column)), state)
        folders.update(new)
        return read_folders(spark, list(new.values()), schema)

    arrived = stored(earliest_copies(failures), "arrived-failures")
    failed = runs.where("outcome = 'failure'").select("run_id", "repository", "commit_sha", "started_at")
    # Of a failure known before, only the order of its copies and its run are read, not the message.
    known = taken("copies", _parts(arrived.select("failure_id")), PLACES)
    order = [c for c in known.columns if c != "failure_id"]
    before = known.select("failure_id", F.struct(*order).alias("before"))
    newer = arrived.join(before, "failure_id", "left").where(F.col("before").isNull() | (F.struct(*order) < F.col("before")))
    newer = stored(newer, "new-copies") if folders else newer
    copies, moved = newer.select(*arrived.columns), newer.where("before IS NOT NULL").select("failure_id", "before.run_id")
    places = known.join(moved, "failure_id", "left_anti").unionByName(copies.select(*known.columns))
    written("copies", places, "failure_id", PLACES)

    touched = _parts(failed.select("run_id").union(copies.select("run_id")).union(moved.select("run_id")))
    others = taken("failures", touched, COPIES).join(moved, "failure_id", "left_anti")
    by_run = written("failures", others.unionByName(copies), "run_id", COPIES)
    failed_runs = written("runs", taken("runs", touched, RUNS).unionByName(failed), "run_id", RUNS)
    taken("reports", touched, REPORTS)
    written("reports", run_reports(failed_runs, by_run), "run_id", REPORTS)
    write_commit(spark, state, index, save_list(spark, folders, state))


def current_reports(spark: SparkSession, state: str) -> DataFrame:
    """The reports of the last commit under ``state``; none before the first."""
    done = last_commit(spark, state)
    folders = load_list(spark, done["snapshot"]) if done else {}
    return read_folders(spark, [path for key, path in folders.items() if key.startswith("reports-")], REPORTS)
