"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from faultlens.plans import jobs
from faultlens.plans.oracle import ORACLE_SQL
from oracle_compare import compare, duckdb_connection

READERS = {"read_failures": jobs.read_failures_job, "read_log_chunks": jobs.read_log_chunks_job}


def _job(name):
    return READERS.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    ok, message = compare(_job(name)(spark, base), duckdb_connection(base), ORACLE_SQL[name])
    assert ok, message
