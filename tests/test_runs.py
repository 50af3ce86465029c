"""The run history on small tables made up for the tests: spells over hours, ties, restarts."""

from __future__ import annotations

import datetime as dt

from faultlens.operators import runs as ru
from faultlens.sources.tables import CI_RUNS_SCHEMA
from faultlens.streaming.live import current_open_runs, read_stream, stream_open_runs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _runs(spark, outcomes, repository="a/b", first_id=1, minutes=25):
    """Runs of one repository, ``minutes`` apart, with the given outcomes."""
    rows = [
        (first_id + i, repository, "c0ffee", START + dt.timedelta(minutes=minutes * (first_id + i)), outcome)
        for i, outcome in enumerate(outcomes)
    ]
    return spark.createDataFrame(rows, CI_RUNS_SCHEMA).coalesce(1)


def test_outages_span_hours_and_skip_cancelled_runs(spark):
    runs = _runs(spark, ["failure", "cancelled", "failure", None, "failure", "success", "success", "failure"])
    failures = spark.createDataFrame([(1, "Timeout"), (1, "Timeout"), (5, "Build"), (6, "Ignored"), (8, None)], "run_id long, failure_type string")
    got = {r.first_run_id: r for r in ru.repository_outages(runs, failures).collect()}
    assert {k: (r.failed_runs, r.failure_types) for k, r in got.items()} == {1: (3, ["Build", "Timeout"]), 8: (1, [])}
    assert got[1].recovery_seconds == 5 * 25 * 60
    assert got[8].recovered_at is None


def test_streaks_keep_the_earliest_of_equal_ones_and_repositories_without_failures(spark):
    runs = _runs(spark, ["failure", "failure", "success", "failure", "failure"])
    runs = runs.unionByName(_runs(spark, ["cancelled", None], "c/d", 20))
    got = {r.repository: (r.longest_streak, r.first_run_id, r.last_run_id) for r in ru.repository_failure_streaks(runs).collect()}
    assert got == {"a/b": (2, 1, 2), "c/d": (0, None, None)}


def test_runs_in_the_same_second_go_by_id(spark):
    runs = _runs(spark, ["success", "failure", "success", "failure"], minutes=0)
    streak = ru.repository_failure_streaks(runs).first()
    assert (streak.longest_streak, streak.first_run_id) == (1, 2)
    assert ru.repository_status(ru.open_runs(runs)).first().failing_runs == 1


def test_no_runs_give_no_rows(spark):
    none = spark.createDataFrame([], CI_RUNS_SCHEMA)
    failures = spark.createDataFrame([], "run_id long, failure_type string")
    assert ru.repository_outages(none, failures).count() == 0
    assert ru.repository_failure_streaks(none).count() == 0
    assert ru.flaky_commits(none, failures).count() == 0


def test_status_stream_takes_late_runs_and_goes_on_after_a_stop(spark, scratch):
    folder, state, checkpoint = f"{scratch}/runs", f"{scratch}/state", f"{scratch}/checkpoint"

    def board():
        stream_open_runs(read_stream(spark, folder, CI_RUNS_SCHEMA, max_files_per_trigger=1), state, checkpoint)
        return ru.repository_status(current_open_runs(spark, state)).collect()

    _runs(spark, ["failure", "failure", "failure"], first_id=10).write.mode("append").parquet(folder)
    assert board()[0].failing_runs == 3
    assert board()[0].failing_runs == 3  # nothing new, nothing counted twice
    late = _runs(spark, ["failure", "success"], first_id=1)  # older than all runs so far
    late.write.mode("append").parquet(folder)
    assert board()[0].failing_runs == 3
    _runs(spark, ["success", "cancelled"], first_id=13).write.mode("append").parquet(folder)
    (row,) = board()
    assert (row.failing, row.failing_runs, row.failing_since, row.last_run_id) == (False, 0, None, 13)
