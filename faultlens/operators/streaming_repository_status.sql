-- Whether each repository's last run failed, and since when its runs have been failing.
WITH ended AS (
    SELECT *, row_number() OVER (PARTITION BY repository ORDER BY started_at, run_id) AS place
    FROM ci_runs WHERE outcome IN ('failure', 'success')
),
passes AS (
    SELECT repository, coalesce(max(place) FILTER (outcome = 'success'), 0) AS last_pass FROM ended GROUP BY repository
)
SELECT repository, count(*) FILTER (place > last_pass) > 0 AS failing,
    count(*) FILTER (place > last_pass) AS failing_runs,
    min(started_at) FILTER (place > last_pass) AS failing_since,
    last(run_id ORDER BY place) AS last_run_id,
    max(started_at) AS last_started_at
FROM ended JOIN passes USING (repository)
GROUP BY repository
