-- Series of failed runs between passed ones, with the run that ended each and the failure types seen.
WITH ended AS (
    SELECT * FROM ci_runs WHERE outcome IN ('failure', 'success')
),
numbered AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER (
        PARTITION BY repository ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS spell
    FROM ended
),
types AS (
    SELECT numbered.repository, spell, list_sort(list(DISTINCT f.failure_type)) AS failure_types
    FROM numbered JOIN failures f USING (run_id)
    WHERE outcome = 'failure' AND f.failure_type IS NOT NULL
    GROUP BY ALL
),
outages AS (
    SELECT repository, spell,
        first(run_id ORDER BY started_at, run_id) FILTER (outcome = 'failure') AS first_run_id,
        min(started_at) FILTER (outcome = 'failure') AS started_at,
        count(*) FILTER (outcome = 'failure') AS failed_runs,
        min(started_at) FILTER (outcome = 'success') AS recovered_at
    FROM numbered GROUP BY ALL
)
SELECT first_run_id, repository, started_at, failed_runs, recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds,
    coalesce(failure_types, []) AS failure_types
FROM outages LEFT JOIN types USING (repository, spell)
WHERE failed_runs > 0
