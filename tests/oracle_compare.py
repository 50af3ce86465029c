"""Compare a Spark DataFrame with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("failures", "log_chunks", "fault_catalog", "users", "user_changes", "user_payloads", "ci_runs", "failure_type_aliases")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def normalised_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_enough(extra: Counter, missing: Counter) -> bool:
    """Rows left over on both sides pair up when their floats differ only by rounding."""
    left = list(extra.elements())
    right = list(missing.elements())
    if len(left) != len(right):
        return False
    for row in left:
        match = next((i for i, other in enumerate(right) if _close(row, other)), None)
        if match is None:
            return False
        right.pop(match)
    return True


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (floats to ``digits`` significant digits)."""
    cols = spark_df.columns
    got = normalised_rows(spark_df.collect(), digits)
    rel = con.sql(sql)
    want_cols = list(rel.columns)
    if want_cols != cols:
        return False, f"columns differ: spark {cols} vs sql {want_cols}"
    want = normalised_rows(rel.fetchall(), digits)
    if got == want or _close_enough(got - want, want - got):
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark-only {sum((got - want).values())}: {extra}\nsql-only {sum((want - got).values())}: {missing}"


def same_rows(left_rows, right_rows, digits: int = 9) -> bool:
    """Two row collections hold the same multiset, floats compared to rounding."""
    a, b = normalised_rows(left_rows, digits), normalised_rows(right_rows, digits)
    return a == b or _close_enough(a - b, b - a)
