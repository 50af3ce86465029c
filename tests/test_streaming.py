"""Streams over several arriving files, restarted on the same checkpoint, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faultlens.operators import golden as go
from faultlens.operators import payloads as pa
from faultlens.operators import profiles as pr
from faultlens.operators import run_reports
from faultlens.operators import users as us
from faultlens.operators.failures import FAILURE_COLUMNS, distinct_failures
from faultlens.plans import jobs
from faultlens.sources.catalog import make_fault_catalog
from faultlens.sources.tables import FAILURES_SCHEMA, USER_CHANGES_SCHEMA, USER_PAYLOADS_SCHEMA, read_log_chunks
from faultlens.streaming import live
from oracle_compare import same_rows


def _arrive(path: Path, data: bytes, order: int) -> None:
    """Write a file with a modification time that fixes its arrival order."""
    path.write_bytes(data)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def split_table(source: str, folder: Path, parts: int) -> list[Path]:
    """Write the rows of ``source`` as ``parts`` files in arrival (row) order."""
    table = pq.read_table(source)
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(source: str, scratch: str, parts: int = 3):
    """All parts in ``parts/``; an ``in/`` folder that starts with all but the last part."""
    every = split_table(source, Path(scratch) / "parts", parts)
    incoming = Path(scratch) / "in"
    incoming.mkdir()
    for i, p in enumerate(every[:-1]):
        _arrive(incoming / p.name, p.read_bytes(), i)
    return every, incoming


def deliver_last(every, incoming):
    _arrive(incoming / every[-1].name, every[-1].read_bytes(), len(every))


def rows(df):
    return Rows(df.collect())


class Rows:
    """Rows compared as a multiset, floats to rounding."""

    def __init__(self, collected):
        self.collected = collected

    def __eq__(self, other):
        return same_rows(self.collected, other.collected)

    def __repr__(self):
        return f"Rows({len(self.collected)})"


def test_profiles_stream_restarts_without_double_counting(spark, data_dir, scratch):
    every, incoming = staged(f"{data_dir}/sf0.001/failures.parquet", scratch)
    out, ckpt = f"{scratch}/profiles", f"{scratch}/ckpt"
    stream = lambda: live.read_stream(spark, str(incoming), FAILURES_SCHEMA, max_files_per_trigger=1)
    live.stream_fault_profiles(stream(), out, ckpt)
    deliver_last(every, incoming)
    live.stream_fault_profiles(stream(), out, ckpt)
    batch = pr.fault_profiles(spark.read.schema(FAILURES_SCHEMA).parquet(str(Path(scratch) / "parts")))
    assert rows(spark.read.parquet(out)) == rows(batch)


def test_distinct_stream_passes_each_id_once(spark, data_dir, scratch):
    every, incoming = staged(f"{data_dir}/sf0.001/failures.parquet", scratch)
    out, ckpt = f"{scratch}/distinct", f"{scratch}/ckpt"
    stream = lambda: live.read_stream(spark, str(incoming), FAILURES_SCHEMA, max_files_per_trigger=1)
    live.stream_distinct_failures(stream(), out, ckpt)
    deliver_last(every, incoming)
    live.stream_distinct_failures(stream(), out, ckpt)
    got = live.read_distinct_failures(spark, out)
    assert got.count() == got.select("failure_id").distinct().count()
    batch = distinct_failures(spark.read.schema(FAILURES_SCHEMA).parquet(str(Path(scratch) / "parts")), with_count=False)
    assert rows(got) == rows(batch.select(*FAILURE_COLUMNS))


def test_user_change_stream_matches_the_batch_merge(spark, data_dir, scratch):
    every, incoming = staged(f"{data_dir}/sf0.001/user_changes.parquet", scratch, parts=4)
    users = spark.read.parquet(f"{data_dir}/sf0.001/users.parquet")
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    stream = lambda: live.read_stream(spark, str(incoming), USER_CHANGES_SCHEMA, max_files_per_trigger=1)
    live.stream_user_changes(users, stream(), state, ckpt)
    deliver_last(every, incoming)
    live.stream_user_changes(users, stream(), state, ckpt)
    changes = spark.read.schema(USER_CHANGES_SCHEMA).parquet(str(Path(scratch) / "parts"))
    assert rows(live.current_users(spark, users, state)) == rows(us.user_snapshot_after_changes(users, changes))
    outcomes = spark.read.parquet(f"{state}/outcomes").drop("batch_id")
    assert rows(outcomes) == rows(us.user_change_outcomes(users, changes))


def test_payload_stream_emits_one_outcome_per_body(spark, data_dir, scratch):
    every, incoming = staged(f"{data_dir}/sf0.001/user_payloads.parquet", scratch)
    out, ckpt = f"{scratch}/outcomes", f"{scratch}/ckpt"
    stream = lambda: live.read_stream(spark, str(incoming), USER_PAYLOADS_SCHEMA, max_files_per_trigger=1)
    live.stream_payload_outcomes(stream(), out, ckpt)
    live.stream_payload_outcomes(stream(), out, ckpt)
    deliver_last(every, incoming)
    live.stream_payload_outcomes(stream(), out, ckpt)
    batch = pa.payload_outcomes(spark.read.schema(USER_PAYLOADS_SCHEMA).parquet(str(Path(scratch) / "parts")))
    assert rows(spark.read.parquet(out)) == rows(batch)


def test_golden_stream_republishes_the_whole_list(spark, data_dir, scratch):
    every, incoming = staged(f"{data_dir}/sf0.001/failures.parquet", scratch)
    chunks = read_log_chunks(spark, f"{data_dir}/sf0.001/log_chunks.parquet")
    catalog = make_fault_catalog(spark, spark.read.parquet(f"{data_dir}/sf0.001/fault_catalog.parquet").collect())
    out, ckpt = f"{scratch}/golden", f"{scratch}/ckpt"
    stream = lambda: live.read_stream(spark, str(incoming), FAILURES_SCHEMA, max_files_per_trigger=1)
    live.stream_golden_dataset(stream(), chunks, catalog, out, ckpt)
    deliver_last(every, incoming)
    live.stream_golden_dataset(stream(), chunks, catalog, out, ckpt)
    failures = spark.read.schema(FAILURES_SCHEMA).parquet(str(Path(scratch) / "parts"))
    from faultlens.sources.golden_io import read_golden

    assert rows(read_golden(spark, out)) == rows(go.golden_dataset(failures, chunks, catalog))


def test_watermark_drops_records_for_closed_windows(spark, scratch):
    folder = Path(scratch) / "in"
    folder.mkdir()
    base = dt.datetime(2026, 3, 1, 10, 0)

    def write(name, minutes):
        data = [
            {"failure_id": i, "run_id": i, "repository": "o/r", "occurred_at": base + dt.timedelta(minutes=m),
             "ingested_at": base + dt.timedelta(minutes=m), "failure_stage": "build"}
            for i, m in minutes
        ]
        spark.createDataFrame(
            [tuple(d.get(c) for c in FAILURE_COLUMNS) for d in data], FAILURES_SCHEMA
        ).coalesce(1).write.parquet(str(folder / name))
        order = "abcd".index(name)
        for part in (folder / name).glob("*.parquet"):
            os.utime(part, (1_700_000_000 + order, 1_700_000_000 + order))

    # A batch drops rows older than the watermark left by the batch before it and
    # closes windows with its own, so a window is written one batch after the
    # watermark passes its end; rows for it that arrive later are dropped.
    write("a", [(1, 5), (2, 10)])            # 10:05 and 10:10
    write("b", [(3, 600)])                   # 20:00 moves the watermark to 18:00
    write("c", [(4, 610)])                   # 20:10; the 10:00 window is written with 2
    write("d", [(5, 30), (6, 1000)])         # 10:30 is late and dropped; 02:40 next day
    stream = spark.readStream.schema(FAILURES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    live.stream_hourly_failures(stream, f"{scratch}/hourly", f"{scratch}/ckpt", lateness="2 hours")
    got = {r.window_start: r.failure_count for r in spark.read.parquet(f"{scratch}/hourly").collect()}
    assert got[base] == 2
    assert got[base + dt.timedelta(hours=10)] == 2
    assert sorted(got) == [base, base + dt.timedelta(hours=10)]  # the 02:00 window is still open


def test_streams_read_tables_of_one_or_many_files(spark, data_dir, scratch):

    whole = spark.read.parquet(f"{data_dir}/sf0.001/failures.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/failures.parquet")
    for folder in (scratch, f"{data_dir}/sf0.001"):
        assert jobs.streaming_distinct_failures(spark, folder).count() == whole.select("failure_id").distinct().count()


def test_jobs_go_on_from_a_given_folder(spark, data_dir, scratch):
    """A second call on a longer table equals the batch result."""
    for table in ("failures", "users", "user_changes"):
        every = split_table(f"{data_dir}/sf0.001/{table}.parquet", Path(scratch) / "parts" / table, 3)
        folder = Path(scratch) / f"{table}.parquet"
        folder.mkdir()
        for i, part in enumerate(every if table == "users" else every[:-1]):
            _arrive(folder / part.name, part.read_bytes(), i)
    queries = [jobs.streaming_distinct_failures, jobs.streaming_fault_profiles, jobs.streaming_user_changes]
    for query in queries:
        query(spark, scratch, f"{scratch}/{query.__name__}").count()
    for table in ("failures", "user_changes"):
        part = Path(scratch) / "parts" / table / "part-002.parquet"
        _arrive(Path(scratch) / f"{table}.parquet" / part.name, part.read_bytes(), 3)
    got = [query(spark, scratch, f"{scratch}/{query.__name__}") for query in queries]
    whole = f"{data_dir}/sf0.001"
    assert rows(got[0]) == rows(jobs.distinct_failures(spark, whole).drop("delivery_count").select(*got[0].columns))
    assert rows(got[1]) == rows(jobs.fault_profiles(spark, whole))
    assert rows(got[2]) == rows(jobs.user_snapshot_after_changes(spark, whole))


def test_run_reports_wait_for_both_streams(spark, scratch):
    """Runs and failures come in any order; a late first copy moves a failure to another run."""
    at = dt.datetime(2026, 3, 1)
    runs_schema = "run_id long, repository string, commit_sha string, started_at timestamp, outcome string"

    def failure(key, run, arrived, kind, message):
        known = {"failure_id": key, "run_id": run, "occurred_at": at + dt.timedelta(minutes=key), "ingested_at": at + dt.timedelta(days=arrived), "failure_type": kind, "error_message": message}
        return tuple(known.get(c) for c in FAILURE_COLUMNS)

    far = 1 << 40
    deliveries = [
        ([(1, "o/a", "c1", at, "failure")], [failure(1, far, 5, "x", "early"), failure(2, 1, 5, None, None)]),
        ([(far, "o/b", None, at, "failure"), (3, "o/a", "c3", at, "success")], [failure(3, 3, 5, "x", "none")]),
        ([], [failure(1, 1, 2, "y", "moved"), failure(2, 1, 9, "z", "later copy"), failure(4, 1, 9, "a", None)]),
    ]
    want = [{1: (1, [], None), far: (1, ["x"], "early")}, {1: (3, ["a", "y"], "moved")}]
    seen = []
    for i, (runs, failures) in enumerate(deliveries):
        spark.createDataFrame(runs, runs_schema).coalesce(1).write.mode("append").parquet(f"{scratch}/ci_runs.parquet")
        spark.createDataFrame(failures, FAILURES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/failures.parquet")
        got = jobs.streaming_run_reports(spark, scratch, f"{scratch}/state").collect()
        seen.append({r["run_id"]: (r["failure_count"], r["failure_types"], r["first_error"]) for r in got})
    assert seen == [{1: (1, [], None)}, *want]


def test_run_reports_keep_each_message_once(spark, scratch):
    """A failure's copies arrive in two batches, the earliest last and for another run; made up for this test."""
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    runs = spark.createDataFrame([(r, "a/b", "c", at(1), "failure") for r in (1, 2)], "run_id long, repository string, commit_sha string, started_at timestamp, outcome string")
    came = lambda *rows: spark.createDataFrame([(7, run, at(2), at(hour), "T", f"at {hour}") for run, hour in rows], run_reports.COPIES)
    for index, rows in enumerate([[(1, 9)], [(1, 10), (2, 8)], [(1, 9)]]):
        run_reports.merge_arrivals(runs.where("run_id > 0" if index == 0 else "false"), came(*rows), scratch, index)
    assert [(r["run_id"], r["failure_count"], r["first_error"]) for r in run_reports.current_reports(spark, scratch).collect()] == [(2, 1, "at 8")]
    copies = spark.read.parquet(*(str(p) for p in Path(scratch).glob("versions/*/folder=copies-*")))
    assert "error_message" not in copies.columns
