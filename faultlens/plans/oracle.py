"""Reference SQL of the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the operator modules is DuckDB SQL over the
input tables registered as views under their table names.  The test suite
runs every query in Spark and its SQL in DuckDB and compares the results.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("faultlens.operators")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = _load()
