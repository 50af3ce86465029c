"""When the share of failing runs in a repository changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day
from .failures import count_if, count_rows

TIE = 1e-6


def best_periods(runs: np.ndarray, failed: np.ndarray, penalty: float) -> list[int]:
    """The first day of each period of the cheapest split of a series of days.

    A period costs ``penalty`` and twice the negative log-likelihood of its failures at a steady
    share.  Of equally cheap splits, one with few periods, and then early ones, is taken.  Works
    back from the last day: what follows a period doesn't depend on what comes before it.
    """

    def times_log(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.where(x > 0, x, 1))

    size = len(runs)
    total, bad = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (runs, failed))
    cost, periods, until = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for first in range(size - 1, -1, -1):
        n, f = total[first + 1 :] - total[first], bad[first + 1 :] - bad[first]
        costs = penalty - 2 * (times_log(f) + times_log(n - f) - times_log(n)) + cost[first + 1 :]
        cheap = np.flatnonzero(costs <= costs.min() + TIE)
        chosen = cheap[periods[first + 1 :][cheap].argmin()]
        cost[first], periods[first], until[first] = costs[chosen], periods[first + 1 + chosen] + 1, first + 1 + chosen
    starts = [0]
    while until[starts[-1]] < size:
        starts.append(int(until[starts[-1]]))
    return starts


def repository_rate_shifts(runs: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The periods of steady failure share of every repository.

    Runs are counted per day first, so a repository is one short series, however many runs it has.
    """
    ended = runs.where("outcome IN ('failure', 'success')")
    daily = ended.groupBy("repository", utc_day(F.col("started_at")).alias("day")).agg(count_rows().alias("runs"), count_if(F.col("outcome") == "failure").alias("failed"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        starts = best_periods(days["runs"].to_numpy(), days["failed"].to_numpy(), penalty)
        period = np.searchsorted(starts, np.arange(len(days)), "right")
        out = days.groupby(period).agg(repository=("repository", "first"), first_day=("day", "first"), last_day=("day", "last"), run_count=("runs", "sum"), failed_runs=("failed", "sum"))
        return out.assign(failure_share=out["failed_runs"] / out["run_count"])

    return daily.groupBy("repository").applyInPandas(split, "repository string, first_day date, last_day date, run_count long, failed_runs long, failure_share double")
