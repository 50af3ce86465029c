"""Recurring sets, rate shifts, reruns and summaries against brute force, on rows made up for these tests and the test tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.functions.time import utc_day
from faultlens.operators import summaries as su
from faultlens.operators.failures import distinct_failures
from faultlens.operators.rate_shifts import best_periods, repository_rate_shifts
from faultlens.operators.runs import recurring_failure_sets
from faultlens.operators.templates import errors_cured_by_rerun
from faultlens.sources.tables import CI_RUNS_SCHEMA, FAILURES_SCHEMA

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def failures(spark, rows):
    names = [f.name for f in FAILURES_SCHEMA.fields]
    full = [{"failure_id": i, "occurred_at": START, "ingested_at": START, "repository": "a/b"} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], FAILURES_SCHEMA)


@pytest.mark.parametrize("rarity", [4, 2000])
def test_recurring_sets_equal_brute_force(spark, rarity):
    chosen = random.Random(5)
    runs = {run: chosen.choices(["A", "B", "C", "D", None], [5, 4, 3, 1, 1], k=chosen.randint(1, 5)) for run in range(60)}
    got = recurring_failure_sets(failures(spark, [{"run_id": run, "failure_type": t} for run, types in runs.items() for t in types]), rarity).collect()
    baskets = [b for types in runs.values() if (b := {t for t in types if t})]
    counts = Counter(c for b in baskets for k in range(1, 5) for c in itertools.combinations(sorted(b), k))
    want = {s: (n, n / len(baskets) / math.prod(counts[(t,)] / len(baskets) for t in s)) for s, n in counts.items() if len(s) > 1 and n * rarity >= len(baskets)}
    assert {tuple(r["failure_types"]): (r["run_count"], pytest.approx(r["lift"])) for r in got} == want


def test_no_set_recurs_in_runs_with_one_type(spark):
    single = failures(spark, [{"run_id": 1, "failure_type": "A"}, {"run_id": 2, "failure_type": None}])
    assert recurring_failure_sets(single).count() == recurring_failure_sets(single.limit(0)).count() == 0


def cheapest_split(runs, failed, penalty):
    """The best of all ways to split the days, by trying each."""

    def cost(i, j):
        n, f = sum(runs[i:j]), sum(failed[i:j])
        return penalty - 2 * sum(x * math.log(x / n) for x in (f, n - f) if x)

    splits = []
    for cuts in itertools.product([False, True], repeat=len(runs) - 1):
        starts = [0, *(k + 1 for k, cut in enumerate(cuts) if cut)]
        splits.append((sum(cost(i, j) for i, j in zip(starts, [*starts[1:], len(runs)])), len(starts), starts))
    least = min(splits)[0]
    return min(s[1:] for s in splits if s[0] <= least + 1e-6)[1]


def test_periods_equal_the_best_of_all_splits():
    chosen = random.Random(6)
    for size in [1, 2, *[9] * 30]:
        runs = [chosen.randint(1, 12) for _ in range(size)]
        failed = [chosen.choice([0, n // 2, n]) for n in runs]
        for penalty in (0.5, 3.0):
            assert best_periods(np.array(runs), np.array(failed), penalty) == cheapest_split(runs, failed, penalty)


def test_planted_shift_is_found_and_steady_shares_are_not_split(spark):
    rows, shares = [], {"steady": lambda day: 0.3, "worse": lambda day: 0.1 if day < 20 else 0.7}
    for name, share in shares.items():
        for k in range(2000):
            day = k % 40
            outcome = "failure" if (k // 40) % 10 < share(day) * 10 else "success"
            rows.append((len(rows), name, None, START + dt.timedelta(days=day), outcome))
    rows += [(9999, "idle", None, START, "cancelled"), (10000, "idle", None, START, None)]
    got = repository_rate_shifts(spark.createDataFrame(rows, CI_RUNS_SCHEMA)).orderBy("repository", "first_day").collect()
    day = lambda k: (START + dt.timedelta(days=k)).date()
    assert [tuple(r) for r in got] == [
        ("steady", day(0), day(39), 2000, 600, 0.3),
        ("worse", day(0), day(19), 1000, 100, 0.1),
        ("worse", day(20), day(39), 1000, 700, 0.7),
    ]


def test_reruns_go_by_commit_and_time(spark):
    outcomes = [("c1", "failure"), ("c1", "failure"), ("c1", "cancelled"), ("c1", "success"), ("c2", "failure"), (None, "failure"), (None, "success")]
    runs = spark.createDataFrame([(i, "a/b", sha, START + dt.timedelta(minutes=i), o) for i, (sha, o) in enumerate(outcomes)], CI_RUNS_SCHEMA)
    errors = failures(spark, [{"run_id": i, "error_message": f"lost node {i}\ntrace"} for i in (0, 0, 1, 4, 5)] + [{"run_id": 3, "error_message": "only shown by a passed run"}])
    got = errors_cured_by_rerun(runs, errors).collect()
    assert [tuple(r) for r in got] == [("lost node 0", 3, 2, 1, 0.5)]


def test_summaries_stay_within_their_error(spark, data_dir, scratch):
    distinct = distinct_failures(spark.read.parquet(f"{data_dir}/sf0.01/failures.parquet"), with_count=False)
    rows = distinct.select("occurred_at", "failure_type", "repository", "cpu_usage_pct", "memory_usage_mb", utc_day(F.col("occurred_at")).alias("day")).collect()
    su.store_summaries(distinct, f"{scratch}/all")
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["failure_type"], r["day"]].append(r)
    got = su.daily_failure_summaries(su.read_summaries(spark, f"{scratch}/all")).collect()
    assert {(r["failure_type"], r["day"]) for r in got} == set(by_day)
    for r in got:
        known = [x for k in range(28) for x in by_day.get((r["failure_type"], r["day"] - dt.timedelta(days=k)), ())]
        assert r["failure_count"] == len(known)
        exact = len({x["repository"] for x in known})
        assert abs(r["repository_estimate"] - exact) <= 0.05 * exact
        for column, estimate in (("cpu_usage_pct", r["cpu_p95"]), ("memory_usage_mb", r["memory_p95"])):
            values = [x[column] for x in known if x[column] is not None]
            assert (estimate is None) == (not values)
            if values:
                assert sum(v <= estimate for v in values) >= 0.93 * len(values) and sum(v < estimate for v in values) <= 0.97 * len(values)


def test_new_failures_replace_their_day_only(spark, scratch):
    table = f"{scratch}/summaries"
    su.store_summaries(failures(spark, [{"occurred_at": START}, {"occurred_at": START + dt.timedelta(days=1)}]), table)
    su.store_summaries(failures(spark, [{"occurred_at": START}] * 3), table)
    assert [r["failure_count"] for r in su.read_summaries(spark, table).orderBy("day").collect()] == [3, 1]
    assert su.daily_failure_summaries(su.read_summaries(spark, f"{scratch}/none")).count() == 0
