-- For each failed run, the catalogued type that earlier runs with the same first error had most often.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
leads AS (
    SELECT r.run_id, r.started_at, f.failure_type,
        trim(regexp_replace(regexp_replace(split_part(f.error_message, chr(10), 1), '[0-9]+', '0', 'g'),
            '[\t\x0B-\x0D ]+', ' ', 'g'), ' ') AS signature
    FROM ci_runs r JOIN firsts f USING (run_id)
    WHERE r.outcome = 'failure' AND f.error_message IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY f.occurred_at, f.failure_id) = 1
),
past AS (
    SELECT l.run_id, p.failure_type, count(*) AS n
    FROM leads l JOIN leads p ON p.signature = l.signature AND p.started_at < l.started_at GROUP BY ALL
),
likely AS (
    SELECT run_id, failure_type, n, target_files FROM past JOIN fault_catalog USING (failure_type)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n DESC, failure_type) = 1
)
SELECT l.run_id, l.signature, coalesce((SELECT sum(n) FROM past p WHERE p.run_id = l.run_id), 0)::BIGINT AS past_runs,
    k.failure_type AS likely_type, coalesce(k.n, 0) AS type_runs, k.target_files
FROM leads l LEFT JOIN likely k USING (run_id)
