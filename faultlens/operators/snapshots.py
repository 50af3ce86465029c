"""Stored user snapshots: write-once folders that hold the users and the id counter.

A snapshot folder holds ``users`` (id, name, email) and ``next_id`` (one row:
the next id the service would hand out).  Both are written together and a
snapshot is never written over its own input, so a stopped job leaves the
previous snapshot intact.

``apply_in_committed_ranges`` applies a change log in consecutive seq ranges.
Each range reads the last committed snapshot from storage (which also cuts
the plan lineage) and stores the outcomes.  The snapshot is kept in folders of
neighbouring ids; those with new or deleted users are written anew, and one small
record ``(range_index, last_seq, next_id, path)`` puts them in force.  A
restarted run reads the highest committed record and continues with the
first change after its ``last_seq``, so no change is applied twice or skipped and ids handed out
before the stop are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import users as us
from .versions import load_list, read_folders, save_list, write_folders

USERS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("email", T.StringType())])
IDS_A_FOLDER = 1 << 18

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("range_index", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("next_id", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ]
)


def _write_users(users: DataFrame, path: str) -> None:
    users.select("id", "name", "email").write.mode("errorifexists").parquet(path)


def write_snapshot(users: DataFrame, changes: DataFrame, out: str, next_id: int | None = None) -> None:
    """Merge ``changes`` into ``users`` and store the result and its counter under ``out``."""
    _write_users(us.user_snapshot_after_changes(users, changes, next_id), f"{out}/users")
    us.next_user_id_after_changes(users, changes, next_id).write.mode("errorifexists").parquet(f"{out}/next_id")


def _write_next_id(users: DataFrame, created: DataFrame, out: str, next_id: int | None) -> None:
    count = created.agg(F.count(F.lit(1))).scalar().cast("long")
    start = us.start_id(users, next_id)
    start.select("start_id", count.alias("created_count"), (F.col("start_id") + count).alias("next_id")).write.parquet(f"{out}/next_id")


def after_outcomes(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The users that remain once the changes had these ``outcomes``."""
    created = outcomes.where("outcome = 'created'").select(F.col("user_id").alias("id"), "name", "email")
    deleted = outcomes.where("outcome = 'deleted'").select(F.col("user_id").alias("id"))
    return users.select("id", "name", "email").unionByName(created).join(deleted, "id", "left_anti")


def store_changes(users: DataFrame, changes: DataFrame, out: str, next_id: int | None = None) -> DataFrame:
    """Apply ``changes`` once: store the outcomes, the new snapshot and its counter under ``out``; return the outcomes."""
    us.user_change_outcomes(users, changes, next_id).write.parquet(f"{out}/outcomes")
    outcomes = users.sparkSession.read.parquet(f"{out}/outcomes")
    _write_users(after_outcomes(users, outcomes), f"{out}/users")
    _write_next_id(users, outcomes.where("outcome = 'created'"), out, next_id)
    return outcomes


def append_created_users(users: DataFrame, created: DataFrame, out: str, next_id: int | None = None) -> None:
    """Store the new users (``out/created``), the appended snapshot and the next id."""
    created.write.mode("errorifexists").parquet(f"{out}/created")
    stored = users.sparkSession.read.parquet(f"{out}/created")
    _write_users(users.select("id", "name", "email").unionByName(stored.select("id", "name", "email")), f"{out}/users")
    _write_next_id(users, stored, out, next_id)


def last_commit(spark: SparkSession, state: str) -> dict | None:
    """The highest committed range record under ``state``, or None before the first commit."""
    try:
        records = spark.read.schema(COMMIT_SCHEMA).json(f"{state}/commits/*")
        row = records.orderBy(F.desc("range_index")).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0].asDict() if row else None


def write_commit(
    spark: SparkSession, state: str, index: int, path: str, last_seq: int | None = None, next_id: int | None = None
) -> None:
    """Put the data written at ``path`` in force as number ``index`` under ``state``."""
    record = spark.createDataFrame([(index, last_seq, next_id, path)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("overwrite").json(f"{state}/commits/{index:06d}")


def seq_ranges(changes: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """Cut the seq span of ``changes`` into ``ranges`` consecutive, equal-width ranges."""
    lo, hi = changes.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // ranges))
    return [(s, min(s + width - 1, hi)) for s in range(lo, hi + 1, width)]


def start_state(users: DataFrame, state: str, next_id: int | None = None) -> tuple[DataFrame, int, dict | None]:
    """The snapshot and id counter to continue from: the last commit, else the start."""
    spark = users.sparkSession
    done = last_commit(spark, state)
    if done is None:
        return users.select("id", "name", "email"), us.start_id(users, next_id).first()["start_id"], None
    return read_folders(spark, list(load_list(spark, done["snapshot"]).values()), USERS), done["next_id"], done


def commit_outcomes(users: DataFrame, outcomes: DataFrame, state: str, index: int, last_seq: int, next_id: int | None = None) -> None:
    """Bring the snapshot under ``state`` in line with the stored ``outcomes`` and commit it as range ``index``.

    Only folders with new or deleted users are written.  The commit record comes last, so a
    stop before it leaves the previous commit in force.
    """
    spark = users.sparkSession
    current, counter, done = start_state(users, state, next_id)
    folder = F.floor(F.col("id") / IDS_A_FOLDER)
    kept = {}
    if done is not None:
        moved = outcomes.where("outcome IN ('created', 'deleted')").select(F.col("user_id").alias("id"))
        touched = {str(r[0]) for r in moved.select(folder).distinct().collect()}
        folders = load_list(spark, done["snapshot"])
        current = read_folders(spark, [path for key, path in folders.items() if key in touched], USERS)
        kept = {key: path for key, path in folders.items() if key not in touched}
    snapshot = save_list(spark, kept | write_folders(after_outcomes(current, outcomes), folder, state), state)
    created = outcomes.where("outcome = 'created'").count()
    write_commit(spark, state, index, snapshot, last_seq, counter + created)


def apply_in_committed_ranges(
    users: DataFrame,
    changes: DataFrame,
    state: str,
    ranges: int = 4,
    next_id: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply ``changes`` range by range under the commit folder ``state``.

    Calling it again with the same ``state`` resumes after the last committed
    change, also on a longer log.  The changes that remain are cut into
    ``ranges``.  ``stop_after`` ends the call after that many newly committed
    ranges, as a stopped run would.  Returns the last committed snapshot.
    """
    spark = users.sparkSession
    done = last_commit(spark, state)
    first = 0
    if done is not None:
        changes = changes.filter(F.col("seq") > done["last_seq"])
        first = done["range_index"] + 1
    for index, (lo, hi) in enumerate(seq_ranges(changes, ranges)[:stop_after], first):
        current, counter, _ = start_state(users, state, next_id)
        # A fresh folder per attempt: one that a stopped run leaves behind is never read.
        path = f"{state}/outcomes/{index:06d}-{uuid.uuid4().hex}"
        us.user_change_outcomes(current, changes.filter(F.col("seq").between(lo, hi)), counter).write.parquet(path)
        commit_outcomes(users, spark.read.parquet(path), state, index, hi, next_id)
    return start_state(users, state, next_id)[0]
