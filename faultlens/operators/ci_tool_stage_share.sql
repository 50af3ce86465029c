-- How each CI tool's failure rows split over the stored pipeline stages.
WITH pairs AS (
    SELECT ci_tool, failure_stage, count(*)::BIGINT AS row_count FROM failures GROUP BY ALL
)
SELECT ci_tool, failure_stage, row_count,
       sum(row_count) OVER (PARTITION BY ci_tool)::BIGINT AS tool_rows,
       row_count / sum(row_count) OVER (PARTITION BY ci_tool) AS share
FROM pairs
