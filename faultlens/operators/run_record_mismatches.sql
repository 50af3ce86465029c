-- Runs on which the list of runs and the failure records disagree.
WITH records AS (
    SELECT f.run_id, count(DISTINCT failure_id) AS n, bool_or(f.repository != r.repository) AS other
    FROM failures f LEFT JOIN ci_runs r ON r.run_id = f.run_id GROUP BY f.run_id
),
checked AS (
    SELECT coalesce(r.run_id, f.run_id) AS run_id, r.outcome, coalesce(f.n, 0) AS failure_count,
        list_filter([
            CASE WHEN r.outcome = 'failure' AND f.run_id IS NULL THEN 'no_records' END,
            CASE WHEN f.other THEN 'other_repository' END,
            CASE WHEN r.outcome = 'success' AND f.run_id IS NOT NULL THEN 'passed' END,
            CASE WHEN r.run_id IS NULL THEN 'unlisted' END
        ], lambda x: x IS NOT NULL) AS problems
    FROM ci_runs r FULL JOIN records f ON f.run_id = r.run_id
)
SELECT run_id, problems, outcome, failure_count FROM checked WHERE len(problems) > 0
