"""The golden fault list on small hand-built tables, including edge cases."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Row

from faultlens.operators import golden as go
from faultlens.operators import samples as sa
from faultlens.sources import golden_io
from faultlens.sources.catalog import check_fault_catalog, make_fault_catalog
from faultlens.sources.tables import FAILURES_SCHEMA, LOG_CHUNKS_SCHEMA, conform_schema

#: A small catalog made up for these tests.
RECIPES = [("Timeout", ["app.py"], "Make a request hang.", "test"), ("Build Failure", ["Makefile"], "Break the build.", "build")]


def failures_of(spark, rows):
    cols = [f.name for f in FAILURES_SCHEMA.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, FAILURES_SCHEMA)


def chunks_of(spark, rows):
    return spark.createDataFrame(rows, LOG_CHUNKS_SCHEMA)


def _f(i, ftype, stage="build", sev="HIGH"):
    return {"failure_id": i, "run_id": i, "repository": "o/r", "failure_type": ftype, "failure_stage": stage, "severity": sev}


def test_sample_pool_filters_limits_then_dedupes(spark):
    rows = [
        (1, None, None, "first", None),
        (2, None, "", "", None),  # empty text is dropped before the limit
        (3, None, "k", " ", None),  # only spaces stays
        (4, None, None, "last for empty key", None),
        (5, None, "k", "x" * 400, None),
        (6, None, "late", "beyond the limit", None),
    ]
    pool = sa.error_sample_pool(chunks_of(spark, rows), limit=4).orderBy("slot").collect()
    assert [(r.slot, r.keywords, r.first_chunk_id) for r in pool] == [(0, "", 1), (1, "k", 3)]
    assert pool[0].sample == "last for empty key"
    assert pool[1].sample == "x" * 300


def test_truncation_counts_code_points(spark):
    text = "\U0001F600" * 301
    pool = sa.error_sample_pool(chunks_of(spark, [(1, None, "e", text, None)])).collect()
    assert pool[0].sample == "\U0001F600" * 300


def test_golden_numbering_samples_and_unknown_types(spark):
    catalog = make_fault_catalog(spark, RECIPES)
    rows = [_f(i, "Timeout", "test") for i in range(3)] + [_f(10 + i, "Flaky Runner") for i in range(5)]
    rows += [_f(20, "Build Failure", None, None), _f(21, None), _f(22, "timeout ")]
    chunks = chunks_of(spark, [(1, None, "a", "A", None), (2, None, "b", "B", None)])
    out = go.golden_dataset(failures_of(spark, rows), chunks, catalog).orderBy("fault_id").collect()
    assert [(r.fault_id, r.fault_category, r.occurrence_count, r.original_error_sample) for r in out] == [
        ("FAULT_0001", "Timeout", 3, "A"),
        ("FAULT_0002", "Build Failure", 1, "B"),
    ]
    assert out[1].pipeline_stage is None and out[1].severity is None
    assert all(r.source_dataset == "kaggle+logchunks" for r in out)


def test_empty_pool_gives_empty_sample(spark):
    catalog = make_fault_catalog(spark, RECIPES)
    chunks = chunks_of(spark, [(1, None, None, None, None), (2, None, None, "", None)])
    out = go.golden_dataset(failures_of(spark, [_f(1, "Timeout")]), chunks, catalog).collect()
    assert [r.original_error_sample for r in out] == [""]


def test_no_catalogued_failures_gives_no_rows(spark):
    catalog = make_fault_catalog(spark, RECIPES)
    chunks = chunks_of(spark, [(1, None, None, "x", None)])
    out = go.golden_dataset(failures_of(spark, [_f(1, "Unknown")]), chunks, catalog)
    assert out.count() == 0
    assert go.golden_fault_count(failures_of(spark, [_f(1, "Unknown")]), catalog).collect() == [Row(fault_count=0, total_occurrences=0)]


def test_fault_ids_widen_past_four_digits(spark):
    df = spark.range(9998, 10002).withColumnRenamed("id", "fault_no")
    ids = [r[0] for r in df.select(go.format_fault_ids()).collect()]
    assert ids == ["FAULT_9998", "FAULT_9999", "FAULT_10000", "FAULT_10001"]


def test_catalog_with_repeated_type_is_rejected(spark):
    entries = [("Timeout", ["a"], "p", "test"), ("Timeout", ["b"], "q", "test")]
    with pytest.raises(Exception, match="repeated or null failure_type"):
        make_fault_catalog(spark, entries).collect()


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "chunk_id bigint, language string")
    with pytest.raises(ValueError, match="lacks declared columns"):
        conform_schema(df, LOG_CHUNKS_SCHEMA)


def test_unreadable_values_become_null(spark):
    df = spark.createDataFrame([("7", "a", "k", "t", "c"), ("x", "a", "k", "t", "c")], "chunk_id string, language string, keywords string, error_chunk string, category string")
    assert [r.chunk_id for r in conform_schema(df, LOG_CHUNKS_SCHEMA).collect()] == [7, None]


def test_json_round_trip_replaces_folder(spark, scratch):
    catalog = make_fault_catalog(spark, RECIPES)
    chunks = chunks_of(spark, [(1, None, None, "line one\nline é two", None)])
    first = go.golden_dataset(failures_of(spark, [_f(1, "Timeout"), _f(2, "Timeout"), _f(3, "Build Failure")]), chunks, catalog)
    out = f"{scratch}/golden"
    assert golden_io.write_golden(first, out) == 2
    second = go.golden_dataset(failures_of(spark, [_f(1, "Timeout")]), chunks, catalog)
    assert golden_io.write_golden(second, out) == 1
    back = golden_io.read_golden(spark, out)
    assert back.schema == golden_io.GOLDEN_SCHEMA
    assert sorted(back.collect()) == sorted(second.collect())
    assert len(back.inputFiles()) == 1


def test_reading_a_folder_without_data_fails(spark, scratch):
    folder = Path(scratch) / "marker_only"
    folder.mkdir()
    (folder / "_SUCCESS").write_text("")
    with pytest.raises(FileNotFoundError):
        golden_io.read_golden(spark, str(folder))


def test_an_empty_golden_list_reads_back_empty(spark, scratch):
    golden_io.write_golden(spark.createDataFrame([], golden_io.GOLDEN_SCHEMA), f"{scratch}/none")
    assert golden_io.read_golden(spark, f"{scratch}/none").count() == 0


def test_check_passes_a_clean_catalog(spark):
    entries = [("Timeout", ["a", "b"], "p", "test"), ("timeout", ["c"], "q", "test")]
    rows = check_fault_catalog(make_fault_catalog(spark, entries)).orderBy("failure_type").collect()
    assert [r.failure_type for r in rows] == ["Timeout", "timeout"]
    assert rows[0].target_files == ["a", "b"]
