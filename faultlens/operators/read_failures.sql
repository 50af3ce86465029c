-- Every failure row with its thirteen declared columns.
SELECT failure_id, run_id, repository, occurred_at, ingested_at, failure_type, failure_stage, severity, cpu_usage_pct, memory_usage_mb, ci_tool, language, error_message FROM failures
