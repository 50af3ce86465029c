"""Held-out accuracy of the text classifiers and the shape of the resource clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultlens.plans import jobs


def test_log_category_classifier_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    chunks = jobs.read_log_chunks_job(spark, base)
    predicted = jobs.log_category_classifier(spark, base)
    truth = chunks.select("chunk_id", "category")
    joined = predicted.join(truth, "chunk_id")
    held_out = chunks.filter(
        F.col("category").isNotNull() & F.col("error_chunk").isNotNull() & (F.col("error_chunk") != "")
        & (F.col("chunk_id") % 5 == 0)
    )
    assert predicted.count() == held_out.count()
    seen = {r[0] for r in chunks.filter(F.col("chunk_id") % 5 != 0).select("category").distinct().collect()}
    assert {r[0] for r in predicted.select("predicted_category").distinct().collect()} <= seen
    accuracy = joined.filter(F.col("predicted_category") == F.col("category")).count() / joined.count()
    assert accuracy >= 0.8, accuracy


def test_failure_type_from_message_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    predicted = jobs.failure_type_from_message(spark, base)
    truth = jobs.distinct_failures(spark, base).select("failure_id", "failure_type")
    joined = predicted.join(truth, "failure_id")
    assert joined.count() == predicted.count()
    catalog = {r[0] for r in jobs.fault_catalog_check(spark, base).select("failure_type").collect()}
    assert {r[0] for r in predicted.select("predicted_type").distinct().collect()} <= catalog
    assert predicted.filter(F.col("failure_id") % 5 != 0).count() == 0
    accuracy = joined.filter(F.col("predicted_type") == F.col("failure_type")).count() / joined.count()
    assert accuracy >= 0.85, accuracy


def test_resource_clusters_cover_all_measured_failures(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    clusters = jobs.resource_usage_clusters(spark, base).collect()
    measured = jobs.distinct_failures(spark, base).filter(
        (F.col("cpu_usage_pct") >= 0) & (F.col("memory_usage_mb") > 0)
    ).count()
    assert sum(r.failure_count for r in clusters) == measured
    assert [r.cluster for r in clusters] == sorted(r.cluster for r in clusters)
    assert abs(sum(r.share for r in clusters) - 1.0) < 1e-9
