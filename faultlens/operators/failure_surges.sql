-- Hours with far more failures of a type than in the 168 hours before.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
per_hour AS (
    SELECT failure_type, epoch_us(occurred_at) // 3600000000 AS hour, count(*) AS n, count(DISTINCT repository) AS repositories
    FROM firsts GROUP BY ALL
),
compared AS (
    SELECT a.failure_type, a.hour, a.n, a.repositories,
        coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM per_hour a LEFT JOIN per_hour b
        ON a.failure_type IS NOT DISTINCT FROM b.failure_type AND b.hour BETWEEN a.hour - 168 AND a.hour - 1
    GROUP BY ALL
)
SELECT failure_type, make_timestamp(hour * 3600000000) AS hour_start, n AS failure_count,
    total / 168 AS baseline_mean, repositories AS repository_count
FROM compared
WHERE hour >= (SELECT min(hour) FROM per_hour) + 168
    AND n * 168 > total AND (n * 168 - total) * (n * 168 - total) > 9 * (168 * squares - total * total)
