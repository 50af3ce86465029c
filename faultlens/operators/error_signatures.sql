-- Distinct failures by the first line of their message, numbers and spacing set aside.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
signed AS (
    SELECT *, trim(regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '0', 'g'),
        '[\t\x0B-\x0D ]+', ' ', 'g'), ' ') AS signature
    FROM firsts WHERE error_message IS NOT NULL
)
SELECT signature, count(*) AS failure_count, count(DISTINCT repository) AS repository_count,
    min(occurred_at) AS first_seen, max(occurred_at) AS last_seen,
    coalesce(list_sort(list(DISTINCT failure_type) FILTER (failure_type IS NOT NULL)), []) AS failure_types
FROM signed GROUP BY signature
