"""Structured Streaming versions of the failure, golden and user jobs.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes where the last committed micro-batch ended.  Results that are
rewritten as a whole (profiles, the golden file) are recomputed from
streaming aggregation state; results that grow (outcomes, distinct
failures) are appended per micro-batch into a partition named after the
batch id, which a retried batch overwrites instead of duplicating.

Sources are folders of files.  ``file_glob`` narrows a folder to the files of
one table, for layouts that keep several tables side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import golden as go
from ..operators import payloads as pa
from ..operators import snapshots as sn
from ..operators import users as us
from ..operators.failures import FAILURE_COLUMNS, distinct_failures
from ..operators.profiles import PROFILE_KEYS, rank_profiles
from ..operators.run_reports import merge_arrivals
from ..operators.runs import open_runs
from ..sources import golden_io
from ..sources.tables import CI_RUNS_SCHEMA


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


# --- failure profiles ---------------------------------------------------------


def profile_state(failures: DataFrame) -> DataFrame:
    """Streaming aggregation state of the profiles: counts, sums and tool/language sets."""
    return failures.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("occurrence_count"),
        F.sum("cpu_usage_pct").alias("cpu_sum"),
        F.count("cpu_usage_pct").alias("cpu_n"),
        F.sum("memory_usage_mb").alias("memory_sum"),
        F.count("memory_usage_mb").alias("memory_n"),
        F.collect_set("ci_tool").alias("ci_tools"),
        F.collect_set("language").alias("languages"),
    )


def profiles_from_state(state: DataFrame) -> DataFrame:
    """Ranked profiles from the full aggregation state (one row per key triple)."""
    profiles = state.select(
        *PROFILE_KEYS,
        F.col("occurrence_count").cast("long"),
        (F.col("cpu_sum") / F.col("cpu_n")).alias("avg_cpu"),
        (F.col("memory_sum") / F.col("memory_n")).alias("avg_memory"),
        F.sort_array("ci_tools").alias("ci_tools"),
        F.sort_array("languages").alias("languages"),
    )
    return rank_profiles(profiles)


def stream_fault_profiles(
    failures: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ranked profiles at ``out`` current; each batch replaces the table.

    The aggregation runs in complete mode, so each micro-batch sees every
    profile; its size is the number of key triples, not of rows.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        profiles_from_state(batch).write.mode("overwrite").parquet(out)

    writer = profile_state(failures).writeStream.outputMode("complete").foreachBatch(publish)
    return _finish(_run(writer, checkpoint, available_now), available_now)


# --- golden dataset -----------------------------------------------------------


def stream_golden_dataset(
    failures: DataFrame,
    chunks: DataFrame,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Republish the golden JSON Lines file at ``out`` after every micro-batch.

    Profile counts are the streaming state; the sample pool and the catalog
    are static tables joined in per batch.
    """
    pool = go.error_sample_pool(chunks)

    def publish(counts: DataFrame, batch_id: int) -> None:
        golden_io.write_golden(go.golden_from_profiles(counts, pool, catalog), out)

    counts = failures.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("occurrence_count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _finish(_run(writer, checkpoint, available_now), available_now)


# --- hourly counts with a watermark ------------------------------------------


def stream_hourly_failures(
    failures: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Append one row per closed one-hour event-time window to ``out``.

    A window is closed, written once and its state dropped when the
    watermark (latest event time seen minus ``lateness``) passes its end;
    records for a closed window are dropped.
    """
    stage = F.lower(F.trim(F.col("failure_stage")))
    counts = (
        failures.withWatermark("occurred_at", lateness)
        .groupBy(F.window("occurred_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("failure_count"),
            F.count(F.when(stage == "build", 1)).alias("build_count"),
            F.count(F.when(stage == "test", 1)).alias("test_count"),
            F.count(F.when(stage == "deploy", 1)).alias("deploy_count"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("failure_count").cast("long"),
            F.col("build_count").cast("long"),
            F.col("test_count").cast("long"),
            F.col("deploy_count").cast("long"),
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out)
    return _finish(_run(writer, checkpoint, available_now), available_now)


# --- distinct failures --------------------------------------------------------


def stream_distinct_failures(
    failures: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Pass each failure_id on once, with its earliest-arrived copy, into ``out``.

    Within a micro-batch the earliest copy per id is picked with ``min_by``;
    ids already passed on in earlier batches are removed with an anti join
    against the output's earlier batch partitions.  Each batch writes only
    its own ``batch_id`` partition (dynamic overwrite), so a retried batch
    replaces its partition instead of passing ids on twice.
    """
    spark = failures.sparkSession

    def append_new(batch: DataFrame, batch_id: int) -> None:
        firsts = distinct_failures(batch, with_count=False)
        if batch_id > 0:
            try:
                seen = spark.read.parquet(out).filter(F.col("batch_id") < batch_id).select("failure_id")
                firsts = firsts.join(seen, "failure_id", "left_anti")
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                    raise
        (
            firsts.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    writer = failures.writeStream.foreachBatch(append_new)
    return _finish(_run(writer, checkpoint, available_now), available_now)


def read_distinct_failures(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*FAILURE_COLUMNS)


# --- request bodies -----------------------------------------------------------


def stream_payload_outcomes(
    payloads: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one outcome row per arriving body to the Parquet table ``out``.

    The file sink records every committed batch in its own log, so a
    restarted query writes no row twice.
    """
    writer = pa.payload_outcomes(payloads).writeStream.outputMode("append").format("parquet").option("path", out)
    return _finish(_run(writer, checkpoint, available_now), available_now)


# --- user change log ------------------------------------------------------------


def stream_user_changes(
    users: DataFrame,
    changes: DataFrame,
    state: str,
    checkpoint: str,
    next_id: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply arriving changes to the stored snapshot under ``state``.

    Each micro-batch is applied to the last committed snapshot with the
    stored id counter, and committed together with the last applied seq.  A
    batch whose id is already committed is a replay after a restart and is
    skipped.  Changes must arrive in seq order: a batch holding a seq at or
    below the last applied one cannot be applied in order, so the query
    fails instead of dropping or reordering it.  Outcomes go to
    ``state/outcomes``, one partition per batch id.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        current, counter, done = sn.start_state(users, state, next_id)
        if done is not None and done["range_index"] >= batch_id:
            return
        staged = f"{state}/batches/{batch_id:06d}"
        batch.write.mode("overwrite").parquet(staged)
        applied = batch.sparkSession.read.parquet(staged)
        first, last = applied.agg(F.min("seq"), F.max("seq")).first()
        if last is None:
            return
        if done is not None and first <= done["last_seq"]:
            raise ValueError(f"change seq {first} arrived after seq {done['last_seq']} was applied")
        (
            us.user_change_outcomes(current, applied, counter)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{state}/outcomes")
        )
        outcomes = batch.sparkSession.read.parquet(f"{state}/outcomes").where(F.col("batch_id") == batch_id)
        sn.commit_outcomes(users, outcomes, state, batch_id, last, next_id)

    writer = changes.writeStream.foreachBatch(apply)
    return _finish(_run(writer, checkpoint, available_now), available_now)


def current_users(spark: SparkSession, users: DataFrame, state: str) -> DataFrame:
    """The last committed snapshot under ``state`` (the start snapshot before any commit)."""
    return sn.start_state(users, state)[0]


# --- repository status ------------------------------------------------------------


def stream_open_runs(runs: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the runs that decide each repository's status under ``state``.

    Each micro-batch writes the runs that still matter to a new folder and commits it.  A
    batch that is committed already is a replay after a restart and is skipped.  Runs may
    arrive in any order.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = sn.last_commit(spark, state)
        if done is not None and done["range_index"] >= batch_id:
            return
        path = f"{state}/runs/{batch_id:06d}-{uuid.uuid4().hex}"
        known = current_open_runs(spark, state)
        open_runs(known.unionByName(batch.select(*known.columns))).write.parquet(path)
        sn.write_commit(spark, state, batch_id, path)

    return _finish(_run(runs.writeStream.foreachBatch(apply), checkpoint, available_now), available_now)


def current_open_runs(spark: SparkSession, state: str) -> DataFrame:
    """The runs of the last commit under ``state``; none before the first."""
    done = sn.last_commit(spark, state)
    runs = spark.read.parquet(done["snapshot"]) if done else spark.createDataFrame([], CI_RUNS_SCHEMA)
    return runs.select("repository", "run_id", "started_at", "outcome")


# --- run reports --------------------------------------------------------------------


def stream_run_reports(runs: DataFrame, failures: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a report on each failed run under ``state`` while runs and failures arrive on two streams.

    Both streams feed one query with one checkpoint.  A run is reported once it and a failure
    of it have arrived, in any order and at any distance, and again when more failures do.  A
    batch that is committed already is a replay after a restart and is skipped.
    """
    run, failure = (F.struct(*stream.columns) for stream in (runs, failures))
    arrivals = runs.select(run.alias("run")).unionByName(failures.select(failure.alias("failure")), allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = sn.last_commit(batch.sparkSession, state)
        if done is None or done["range_index"] < batch_id:
            merge_arrivals(batch.where("run IS NOT NULL").select("run.*"), batch.where("failure IS NOT NULL").select("failure.*"), state, batch_id)

    return _finish(_run(arrivals.writeStream.foreachBatch(apply), checkpoint, available_now), available_now)
