-- Commits with both failed and passed runs, and the failure types of the failed ones.
WITH commits AS (
    SELECT repository, commit_sha,
        count(*) FILTER (outcome = 'failure') AS failed_runs,
        count(*) FILTER (outcome = 'success') AS passed_runs
    FROM ci_runs WHERE commit_sha IS NOT NULL GROUP BY ALL
),
types AS (
    SELECT r.repository, r.commit_sha, list_sort(list(DISTINCT f.failure_type)) AS failure_types
    FROM ci_runs r JOIN failures f USING (run_id)
    WHERE r.outcome = 'failure' AND f.failure_type IS NOT NULL
    GROUP BY ALL
)
SELECT repository, commit_sha, failed_runs, passed_runs, coalesce(failure_types, []) AS failure_types
FROM commits LEFT JOIN types USING (repository, commit_sha)
WHERE failed_runs > 0 AND passed_runs > 0
