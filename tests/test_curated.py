"""Merging failure batches into the curated table, on small rows made up for these tests."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from faultlens.operators import curated
from faultlens.operators.curated import merge_batch, merge_in_arrival_batches, read_curated
from faultlens.session import checkpoint_root
from faultlens.sources.tables import FAILURES_SCHEMA


def failures(spark, *rows):
    """Rows of (failure_id, occurred_at day, ingested_at day) in January; the day is kept in ``run_id``."""
    names = [f.name for f in FAILURES_SCHEMA.fields]
    at = lambda day: None if day is None else datetime(2024, 1, day, 12)
    full = [{"failure_id": i, "run_id": came, "occurred_at": at(day), "ingested_at": at(came)} for i, day, came in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], FAILURES_SCHEMA)


def held(spark, table):
    return sorted((r["failure_id"], r["run_id"], r["day"]) for r in read_curated(spark, table).collect())


def test_an_earlier_copy_on_another_day_replaces_the_stored_row(spark, scratch):
    table = f"{scratch}/curated"
    merge_batch(failures(spark, (1, 5, 9), (2, 6, 9), (3, 7, 9)), table)
    untouched = sorted(Path(table).glob("versions/*/folder=2024-01-07"))
    merge_batch(failures(spark, (1, 6, 8), (2, 5, 10)), table)
    want = [(1, 8, date(2024, 1, 6)), (2, 9, date(2024, 1, 6)), (3, 9, date(2024, 1, 7))]
    assert held(spark, table) == want
    assert sorted(Path(table).glob("versions/*/folder=2024-01-07")) == untouched
    merge_batch(failures(spark, (1, 6, 8), (2, 5, 10)), table)
    assert held(spark, table) == want


def test_a_merge_writes_its_rows_only_to_the_table(spark, scratch):
    files = lambda: set(Path(checkpoint_root(spark)).rglob("*.parquet"))
    before = files()
    merge_batch(failures(spark, (1, 5, 9), (1, 6, 8)), f"{scratch}/curated")
    assert held(spark, f"{scratch}/curated") == [(1, 8, date(2024, 1, 6))]
    assert files() == before


def test_rows_without_a_day_survive_later_batches(spark, scratch):
    table = f"{scratch}/curated"
    merge_batch(failures(spark, (1, None, 9), (4, 3, 9)), table)
    merge_batch(failures(spark, (2, None, 9)), table)
    assert {r["failure_id"] for r in read_curated(spark, table).collect()} == {1, 2, 4}


def test_a_failure_without_arrival_time_stops_the_merge(spark, scratch):
    with pytest.raises(ValueError, match="ingested_at"):
        merge_in_arrival_batches(failures(spark, (1, 5, None)), f"{scratch}/curated")


@pytest.mark.parametrize("step", ["write_folders", "save_list", "write_commit"])
def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch, step):
    table = f"{scratch}/curated"
    merge_batch(failures(spark, (1, 5, 9), (2, 5, 9)), table)
    before = held(spark, table)
    real = getattr(curated, step)

    def stop(*args):
        if step != "write_commit":
            real(*args)
        raise KeyboardInterrupt

    later = failures(spark, (1, 6, 8), (3, 5, 9))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(curated, step, stop)
        merge_batch(later, table)
    assert held(spark, table) == before
    merge_batch(later, table)
    assert held(spark, table) == [(1, 8, date(2024, 1, 6)), (2, 9, date(2024, 1, 5)), (3, 9, date(2024, 1, 5))]
