"""Whole jobs: each takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``, or any other source accepted by
``faultlens.sources.tables.load_source``) and returns a lazy DataFrame.

Jobs that have a side effect (publishing the golden file, splitting off
quarantined rows, merging a curated table, writing a user snapshot) write
below a fresh folder of the session's checkpoint root and read the result
back, so the returned frame is what a downstream consumer would see.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import failures as fa
from ..operators import golden as go
from ..operators import logs as lo
from ..operators import payloads as pa
from ..operators import profiles as pr
from ..operators import runs as ru
from ..operators import sample_matches as sm
from ..operators import samples as sa
from ..operators import templates as te
from ..operators import users as us
from ..session import job_dir, stored
from ..sources import golden_io
from ..sources.catalog import check_fault_catalog
from ..sources.tables import (
    read_ci_runs,
    read_failures,
    read_fault_catalog,
    read_log_chunks,
    read_rerun_chunks,
    read_type_aliases,
    read_user_changes,
    read_user_payloads,
    read_users,
    table_path,
)

log = logging.getLogger(__name__)


def _failures(spark: SparkSession, base: str) -> DataFrame:
    return read_failures(spark, table_path(base, "failures"))


def _chunks(spark: SparkSession, base: str) -> DataFrame:
    return read_log_chunks(spark, table_path(base, "log_chunks"))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return check_fault_catalog(read_fault_catalog(spark, table_path(base, "fault_catalog")))


def _users(spark: SparkSession, base: str) -> DataFrame:
    return read_users(spark, table_path(base, "users"))


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_user_changes(spark, table_path(base, "user_changes"))


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_user_payloads(spark, table_path(base, "user_payloads"))


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return read_ci_runs(spark, table_path(base, "ci_runs"))


def _distinct(spark: SparkSession, base: str) -> DataFrame:
    return fa.distinct_failures(_failures(spark, base), with_count=False)


# --- sources ----------------------------------------------------------------


def read_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return _failures(spark, base)


def read_log_chunks_job(spark: SparkSession, base: str) -> DataFrame:
    return _chunks(spark, base)


def fault_catalog_check(spark: SparkSession, base: str) -> DataFrame:
    return _catalog(spark, base)


# --- golden dataset ---------------------------------------------------------


def fault_profiles(spark: SparkSession, base: str) -> DataFrame:
    return pr.fault_profiles(_failures(spark, base))


def error_sample_pool(spark: SparkSession, base: str) -> DataFrame:
    return sa.error_sample_pool(_chunks(spark, base))


def usable_log_chunks(spark: SparkSession, base: str) -> DataFrame:
    return sa.usable_log_chunks(_chunks(spark, base))


def keyword_samples_full(spark: SparkSession, base: str) -> DataFrame:
    return sa.keyword_samples_full(_chunks(spark, base))


def golden_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Publish the golden list to a fresh folder, log its fault count and return the written rows."""
    out = job_dir(spark, "golden") + "/golden_dataset"
    log.info("%d faults written to %s", publish_golden(spark, base, out), out)
    return golden_io.read_golden(spark, out)


def publish_golden(spark: SparkSession, base: str, out_path: str) -> int:
    """Write the golden list as one JSON Lines file at ``out_path``; return the fault count."""
    golden = go.golden_dataset(_failures(spark, base), _chunks(spark, base), _catalog(spark, base))
    return golden_io.write_golden(golden, out_path)


def read_golden_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Publish the golden list to a fresh folder and read it back with the fixed schema."""
    out = job_dir(spark, "golden") + "/golden_dataset"
    publish_golden(spark, base, out)
    return golden_io.read_golden(spark, out)


def golden_fault_count(spark: SparkSession, base: str) -> DataFrame:
    return go.golden_fault_count(_failures(spark, base), _catalog(spark, base))


def _numbered_golden(spark: SparkSession, base: str) -> DataFrame:
    return go.golden_with_numbers(_failures(spark, base), _chunks(spark, base), _catalog(spark, base))


def stage_override_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return go.stage_override_mismatches(_numbered_golden(spark, base))


def golden_category_summary(spark: SparkSession, base: str) -> DataFrame:
    return go.golden_category_summary(_numbered_golden(spark, base))


def catalog_coverage(spark: SparkSession, base: str) -> DataFrame:
    return go.catalog_coverage(_failures(spark, base), _numbered_golden(spark, base), _catalog(spark, base))


def golden_dataset_changes(spark: SparkSession, base: str, cutoff: str = "2026-04-01T00:00:00Z") -> DataFrame:
    return go.golden_dataset_changes(_failures(spark, base), _chunks(spark, base), _catalog(spark, base), cutoff)


# --- failure analytics ------------------------------------------------------


def distinct_failures(spark: SparkSession, base: str) -> DataFrame:
    return fa.distinct_failures(_failures(spark, base))


def failure_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return fa.failure_type_counts(_failures(spark, base), _catalog(spark, base))


def top_failing_repositories(spark: SparkSession, base: str) -> DataFrame:
    return fa.top_failing_repositories(_failures(spark, base))


def daily_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    return fa.daily_failure_counts(_distinct(spark, base))


def hourly_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    return fa.hourly_failure_counts(_distinct(spark, base))


def failure_resource_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return fa.resource_percentiles(_distinct(spark, base))


def approx_resource_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return fa.approx_resource_percentiles(_distinct(spark, base))


def late_failures(spark: SparkSession, base: str) -> DataFrame:
    return fa.late_failures(_distinct(spark, base))


def failure_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Split all failure rows into an accepted part and a quarantine; return the quarantine."""
    table = job_dir(spark, "quarantine")
    fa.split_quarantine(_failures(spark, base), _catalog(spark, base), table)
    return spark.read.parquet(table).where("NOT accepted").select("failure_id", "ingested_at", "reasons")


def uncatalogued_failure_types(spark: SparkSession, base: str) -> DataFrame:
    return fa.uncatalogued_failure_types(_failures(spark, base), _catalog(spark, base))


def near_miss_failure_types(spark: SparkSession, base: str) -> DataFrame:
    return fa.near_miss_failure_types(_failures(spark, base), _catalog(spark, base))


def ci_tool_stage_share(spark: SparkSession, base: str) -> DataFrame:
    return fa.ci_tool_stage_share(_failures(spark, base))


def language_failure_matrix(spark: SparkSession, base: str) -> DataFrame:
    return fa.language_failure_matrix(_distinct(spark, base))


def multi_failure_runs(spark: SparkSession, base: str) -> DataFrame:
    return fa.multi_failure_runs(_distinct(spark, base))


def repository_failure_gaps(spark: SparkSession, base: str) -> DataFrame:
    return fa.repository_failure_gaps(_distinct(spark, base))


def stage_severity_rollup(spark: SparkSession, base: str) -> DataFrame:
    return fa.stage_severity_rollup(_failures(spark, base))


def repository_top_failure_type(spark: SparkSession, base: str) -> DataFrame:
    return fa.repository_top_failure_type(_distinct(spark, base))


def weekly_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    return fa.weekly_failure_trend(_distinct(spark, base))


def resource_correlation(spark: SparkSession, base: str) -> DataFrame:
    return fa.resource_correlation(_distinct(spark, base))


def repository_daily_failures(spark: SparkSession, base: str) -> DataFrame:
    return fa.repository_daily_failures(_distinct(spark, base))


def approx_distinct_repositories_per_type(spark: SparkSession, base: str) -> DataFrame:
    return fa.approx_distinct_repositories_per_type(_failures(spark, base))


def frequent_error_messages(spark: SparkSession, base: str) -> DataFrame:
    return fa.frequent_error_messages(_failures(spark, base))


def resource_usage_clusters(spark: SparkSession, base: str) -> DataFrame:
    from ..models.clusters import resource_usage_clusters as clusters

    return clusters(_distinct(spark, base))


def curated_failures_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the failure table into a fresh curated table in monthly arrival batches."""
    from ..operators.curated import merge_in_arrival_batches, read_curated

    table = job_dir(spark, "curated") + "/curated_failures"
    merge_in_arrival_batches(_failures(spark, base), table)
    return read_curated(spark, table)


def error_signatures(spark: SparkSession, base: str) -> DataFrame:
    return fa.error_signatures(_failures(spark, base))


def failure_surges(spark: SparkSession, base: str) -> DataFrame:
    return fa.failure_surges(_distinct(spark, base))


def failure_type_normalisation_map(spark: SparkSession, base: str) -> DataFrame:
    aliases = read_type_aliases(spark, table_path(base, "failure_type_aliases"))
    return fa.failure_type_normalisation_map(_failures(spark, base), _catalog(spark, base), aliases)


def error_templates(spark: SparkSession, base: str) -> DataFrame:
    return te.error_templates(_failures(spark, base))


def failure_cascades(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.cascades import failure_cascades as trace

    return trace(_distinct(spark, base))


def daily_failure_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Store a summary of every day, then answer from the summaries alone."""
    from ..operators import summaries as su

    table = job_dir(spark, "failure_summaries")
    su.store_summaries(_distinct(spark, base), table)
    return su.daily_failure_summaries(su.read_summaries(spark, table))


def recurring_failure_sets(spark: SparkSession, base: str) -> DataFrame:
    return ru.recurring_failure_sets(_distinct(spark, base))


# --- pipeline runs ----------------------------------------------------------


def outage_recovery_curves(spark: SparkSession, base: str) -> DataFrame:
    return ru.outage_recovery_curves(repository_outages(spark, base), _runs(spark, base))


def repository_rate_shifts(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.rate_shifts import repository_rate_shifts as shifts

    return shifts(_runs(spark, base))


def run_record_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return ru.run_record_mismatches(_runs(spark, base), _failures(spark, base))


def run_diagnoses(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.diagnoses import run_diagnoses as diagnose

    return diagnose(_runs(spark, base), _failures(spark, base), _catalog(spark, base))


def errors_cured_by_rerun(spark: SparkSession, base: str) -> DataFrame:
    return te.errors_cured_by_rerun(_runs(spark, base), _failures(spark, base))


def repository_outages(spark: SparkSession, base: str) -> DataFrame:
    return ru.repository_outages(_runs(spark, base), _failures(spark, base))


def repository_failure_streaks(spark: SparkSession, base: str) -> DataFrame:
    return ru.repository_failure_streaks(_runs(spark, base))


def flaky_commits(spark: SparkSession, base: str) -> DataFrame:
    return ru.flaky_commits(_runs(spark, base), _failures(spark, base))


# --- log excerpts -----------------------------------------------------------


def log_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    return lo.log_keyword_counts(_chunks(spark, base))


def log_category_language_counts(spark: SparkSession, base: str) -> DataFrame:
    return lo.log_category_language_counts(_chunks(spark, base))


def duplicate_log_excerpts(spark: SparkSession, base: str) -> DataFrame:
    return lo.duplicate_log_excerpts(_chunks(spark, base))


def log_chunk_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.log_copies import log_chunk_near_duplicates as find

    return find(_chunks(spark, base), read_rerun_chunks(spark, table_path(base, "rerun_chunks")))


def log_chunk_length_stats(spark: SparkSession, base: str) -> DataFrame:
    return lo.log_chunk_length_stats(_chunks(spark, base))


def log_category_classifier(spark: SparkSession, base: str) -> DataFrame:
    from ..models.text import log_category_classifier as classify

    return classify(_chunks(spark, base))


def failure_type_from_message(spark: SparkSession, base: str) -> DataFrame:
    from ..models.text import failure_type_from_message as diagnose

    return diagnose(_distinct(spark, base), _catalog(spark, base))


def fault_sample_matches(spark: SparkSession, base: str) -> DataFrame:
    return sm.fault_sample_matches(_distinct(spark, base), _chunks(spark, base), _catalog(spark, base))


# --- request bodies ---------------------------------------------------------


def payload_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return pa.payload_outcomes(_payloads(spark, base))


def parsed_payloads(spark: SparkSession, base: str) -> DataFrame:
    return pa.parsed_payloads(_payloads(spark, base))


def payload_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return pa.payload_outcome_summary(pa.payload_outcomes(_payloads(spark, base), keep_bytes=True))


def payload_duplicate_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Create bodies that arrived more than once, with the users each created."""
    return pa.payload_duplicate_bodies(pa.payload_outcomes(_payloads(spark, base), keep_body=True))


def users_created_from_payloads(spark: SparkSession, base: str) -> DataFrame:
    """New users from accepted bodies, appended to a new snapshot with its next id."""
    from ..operators.snapshots import append_created_users

    users = _users(spark, base)
    created = us.users_created_from_payloads(pa.payload_outcomes(_payloads(spark, base)), users)
    out = job_dir(spark, "payload_users")
    append_created_users(users, created, out)
    return spark.read.parquet(f"{out}/created")


# --- users ------------------------------------------------------------------


def list_users(spark: SparkSession, base: str) -> DataFrame:
    """Write all users in id order and return the export as read back."""
    export = job_dir(spark, "users-export")
    us.list_users(_users(spark, base)).orderBy("id").write.parquet(export)
    return spark.read.parquet(export)


def email_domain_counts(spark: SparkSession, base: str) -> DataFrame:
    return us.email_domain_counts(_users(spark, base))


def duplicate_user_emails(spark: SparkSession, base: str) -> DataFrame:
    return us.duplicate_user_emails(_users(spark, base))


def create_email_validity(spark: SparkSession, base: str) -> DataFrame:
    return us.create_email_validity(_changes(spark, base))


def normalized_request_ids(spark: SparkSession, base: str) -> DataFrame:
    return us.normalized_request_ids(_changes(spark, base))


def user_change_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Apply the change log; its outcomes, the new snapshot and next_id go to a new folder."""
    from ..operators.snapshots import store_changes

    return store_changes(_users(spark, base), _changes(spark, base), job_dir(spark, "user_changes"))


def user_snapshot_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """Merge the change log and write the snapshot (with next_id) to a new folder."""
    from ..operators.snapshots import write_snapshot

    out = job_dir(spark, "user_snapshot")
    write_snapshot(_users(spark, base), _changes(spark, base), out)
    return spark.read.parquet(f"{out}/users")


def next_user_id_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """The id counter after the change log, stored for the next run."""
    return stored(us.next_user_id_after_changes(_users(spark, base), _changes(spark, base)), "next_user_id")


def user_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return us.user_lifetimes(_users(spark, base), _changes(spark, base))


def snapshot_lookups(spark: SparkSession, base: str) -> DataFrame:
    return us.snapshot_lookups(_users(spark, base), _changes(spark, base))


def snapshot_delete_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return us.snapshot_delete_outcomes(_users(spark, base), _changes(spark, base))


def change_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return us.change_outcome_summary(us.user_change_outcomes(_users(spark, base), _changes(spark, base)))


def hot_user_requests(spark: SparkSession, base: str) -> DataFrame:
    return us.hot_user_requests(_changes(spark, base))


def user_changes_resume_after_stop(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Merge the change log in committed seq ranges; an existing ``state`` folder is continued."""
    from ..operators.snapshots import apply_in_committed_ranges

    return apply_in_committed_ranges(_users(spark, base), _changes(spark, base), state or job_dir(spark, "user_ranges"))


# --- streams ------------------------------------------------------------------
# Each job reads what its stream has not read yet.  It goes on from the ``state`` folder of an
# earlier call, or starts anew without one.


def _stream(spark: SparkSession, base: str, table: str, schema) -> DataFrame:
    """Stream ``table`` from the folder ``base``, be it one file or a folder of part files."""
    from ..streaming.live import read_stream

    path = f"{base}/{table}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(f.endswith(f"/{table}.parquet") for f in files):  # a stream's path must be a folder
        return read_stream(spark, base, schema, file_glob=f"{table}.parquet")
    return read_stream(spark, path, schema)


def streaming_fault_profiles(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import FAILURES_SCHEMA
    from ..streaming.live import stream_fault_profiles

    root = state or job_dir(spark, "stream_profiles")
    stream_fault_profiles(_stream(spark, base, "failures", FAILURES_SCHEMA), f"{root}/profiles", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/profiles")


def streaming_golden_dataset(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import FAILURES_SCHEMA
    from ..streaming.live import stream_golden_dataset

    root = state or job_dir(spark, "stream_golden")
    stream_golden_dataset(
        _stream(spark, base, "failures", FAILURES_SCHEMA),
        _chunks(spark, base),
        _catalog(spark, base),
        f"{root}/golden_dataset",
        f"{root}/checkpoint",
    )
    return golden_io.read_golden(spark, f"{root}/golden_dataset")


def streaming_hourly_failures_watermark(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import FAILURES_SCHEMA
    from ..streaming.live import stream_hourly_failures

    root = state or job_dir(spark, "stream_hourly")
    stream_hourly_failures(_stream(spark, base, "failures", FAILURES_SCHEMA), f"{root}/hourly", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/hourly")


def streaming_distinct_failures(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import FAILURES_SCHEMA
    from ..streaming.live import read_distinct_failures, stream_distinct_failures

    root = state or job_dir(spark, "stream_distinct")
    stream_distinct_failures(_stream(spark, base, "failures", FAILURES_SCHEMA), f"{root}/distinct", f"{root}/checkpoint")
    return read_distinct_failures(spark, f"{root}/distinct")


def streaming_payload_outcomes(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import USER_PAYLOADS_SCHEMA
    from ..streaming.live import stream_payload_outcomes

    root = state or job_dir(spark, "stream_payloads")
    stream_payload_outcomes(
        _stream(spark, base, "user_payloads", USER_PAYLOADS_SCHEMA), f"{root}/outcomes", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/outcomes")


def streaming_user_changes(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    from ..sources.tables import USER_CHANGES_SCHEMA
    from ..streaming.live import current_users, stream_user_changes

    root = state or job_dir(spark, "stream_users")
    users = _users(spark, base)
    stream_user_changes(
        users, _stream(spark, base, "user_changes", USER_CHANGES_SCHEMA), f"{root}/state", f"{root}/checkpoint"
    )
    return current_users(spark, users, f"{root}/state")


def streaming_repository_status(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The board after all runs so far; an existing ``state`` folder is continued."""
    from ..operators.runs import repository_status
    from ..sources.tables import CI_RUNS_SCHEMA
    from ..streaming.live import current_open_runs, stream_open_runs

    root = state or job_dir(spark, "stream_status")
    stream_open_runs(_stream(spark, base, "ci_runs", CI_RUNS_SCHEMA), f"{root}/state", f"{root}/checkpoint")
    return repository_status(current_open_runs(spark, f"{root}/state"))


def streaming_run_reports(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The reports on all failed runs so far; an existing ``state`` folder is continued."""
    from ..operators.run_reports import current_reports
    from ..sources.tables import CI_RUNS_SCHEMA, FAILURES_SCHEMA
    from ..streaming.live import stream_run_reports

    root = state or job_dir(spark, "stream_reports")
    runs, failures = _stream(spark, base, "ci_runs", CI_RUNS_SCHEMA), _stream(spark, base, "failures", FAILURES_SCHEMA)
    stream_run_reports(runs, failures, f"{root}/state", f"{root}/checkpoint")
    return current_reports(spark, f"{root}/state")
