-- First arrivals that came more than one hour after they happened, with the delay in seconds.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at, run_id ASC NULLS FIRST, repository ASC NULLS FIRST, occurred_at ASC NULLS FIRST, failure_type ASC NULLS FIRST, failure_stage ASC NULLS FIRST, severity ASC NULLS FIRST, cpu_usage_pct ASC NULLS FIRST, memory_usage_mb ASC NULLS FIRST, ci_tool ASC NULLS FIRST, language ASC NULLS FIRST, error_message ASC NULLS FIRST) AS copy_rank FROM failures) WHERE copy_rank = 1)
SELECT failure_id, repository, occurred_at::TIMESTAMP AS occurred_at, ingested_at::TIMESTAMP AS ingested_at,
       (epoch_us(ingested_at) - epoch_us(occurred_at)) / 1000000.0 AS delay_seconds
FROM d
WHERE epoch_us(ingested_at) - epoch_us(occurred_at) > 3600000000
