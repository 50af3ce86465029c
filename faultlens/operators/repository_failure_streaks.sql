-- The longest series of failed runs of every repository.
WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER (
        PARTITION BY repository ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS spell
    FROM ci_runs
),
streaks AS (
    SELECT repository, spell, count(*) AS n,
        first(run_id ORDER BY started_at, run_id) AS first_run_id,
        last(run_id ORDER BY started_at, run_id) AS last_run_id,
        min(started_at) AS first_started_at, max(started_at) AS last_started_at
    FROM numbered WHERE outcome = 'failure' GROUP BY ALL
),
longest AS (
    SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY repository ORDER BY n DESC, spell) = 1
)
SELECT repository, coalesce(n, 0) AS longest_streak, first_run_id, last_run_id, first_started_at, last_started_at
FROM (SELECT DISTINCT repository FROM ci_runs) LEFT JOIN longest USING (repository)
