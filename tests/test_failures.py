"""Distinct failures on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from faultlens.operators.failures import approx_distinct_repositories_per_type, approx_resource_percentiles, distinct_failures, frequent_error_messages, resource_percentiles
from faultlens.sources.tables import FAILURES_SCHEMA


def test_failures_without_arrival_time_keep_their_values(spark):
    def row(**values):
        return tuple(values.get(f.name) for f in FAILURES_SCHEMA.fields)

    late = dt.datetime(2024, 5, 1)
    rows = [row(failure_id=1, repository="x"), row(failure_id=2, repository="y"), row(failure_id=2, repository="z", ingested_at=late)]
    found = distinct_failures(spark.createDataFrame(rows, FAILURES_SCHEMA), with_count=False).collect()
    assert {r["failure_id"]: r["repository"] for r in found} == {1: "x", 2: "z"}


def table(spark, rows):
    """Failures made up for these tests, one for each dict."""
    names = [f.name for f in FAILURES_SCHEMA.fields]
    return spark.createDataFrame([tuple(({"failure_id": i} | r).get(n) for n in names) for i, r in enumerate(rows)], FAILURES_SCHEMA)


def test_percentiles_are_values_at_their_rank(spark):
    values = {"A": [*range(1, 101)], None: [5.0, -1.0, 7.5], "B": [None], "C": [3.0] * 500 + [4.0] * 20}
    rows = [{"failure_type": t, "cpu_usage_pct": None if x is None else float(x), "memory_usage_mb": 1.0 if t == "A" else None} for t, xs in values.items() for x in xs]
    made = table(spark, rows).repartition(6)
    got = {r["failure_type"]: tuple(r)[1:] for r in resource_percentiles(made).collect()}
    assert got == {"A": (100, 50.0, 95.0, 100, 1.0, 1.0), None: (3, 5.0, 7.5, 0, None, None), "B": (0, None, None, 0, None, None), "C": (520, 3.0, 3.0, 0, None, None)}
    assert {r["failure_type"]: tuple(r)[1:] for r in approx_resource_percentiles(made).collect()} == got
    assert resource_percentiles(made.limit(0)).count() == 0


def test_repository_estimates_are_close(spark):
    rows = [{"failure_type": "A" if i % 4 else None, "repository": f"o/{i % 3000}"} for i in range(9000)]
    got = {r["failure_type"]: (r["repository_estimate"], r["row_count"]) for r in approx_distinct_repositories_per_type(table(spark, rows)).collect()}
    assert got == {"A": (pytest.approx(2250, rel=0.05), 6750), None: (pytest.approx(750, rel=0.05), 2250)}


def test_frequent_messages_reach_their_share(spark):
    messages = ["often"] * 30 + ["at the limit"] * 10 + ["just below"] * 9 + [f"once {i}" for i in range(51)] + [None] * 50
    got = frequent_error_messages(table(spark, [{"error_message": m} for m in messages]), min_share=0.1).collect()
    assert {r["error_message"]: r["estimated_count"] for r in got} == {"often": 30.0, "at the limit": 10.0}
