-- Each failed run that has failures, with their number, their types and the message of the first.
WITH firsts AS (
    SELECT DISTINCT ON (failure_id) * FROM failures ORDER BY failure_id, ingested_at
)
SELECT r.run_id, r.repository, r.commit_sha, r.started_at,
    count(*) AS failure_count,
    coalesce(list_sort(list(DISTINCT f.failure_type) FILTER (f.failure_type IS NOT NULL)), []) AS failure_types,
    first(f.error_message ORDER BY f.occurred_at, f.failure_id) AS first_error
FROM ci_runs r JOIN firsts f USING (run_id)
WHERE r.outcome = 'failure'
GROUP BY ALL
