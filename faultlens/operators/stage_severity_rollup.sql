-- Failure rows per (stage, severity), per stage, and in total.
SELECT CASE grouping(failure_stage, severity) WHEN 0 THEN 'stage_severity' WHEN 1 THEN 'stage' ELSE 'total' END AS level,
       failure_stage, severity, count(*)::BIGINT AS row_count
FROM failures
GROUP BY ROLLUP (failure_stage, severity)
