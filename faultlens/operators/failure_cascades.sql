-- Each failure's source: the latest failure with the same error in another repository within the six hours before.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
events AS (
    SELECT failure_id, repository, occurred_at, split_part(error_message, chr(10), 1) AS error
    FROM firsts WHERE error_message IS NOT NULL
),
sources AS (
    SELECT f.failure_id, f.repository, f.error, f.occurred_at, s.repository AS source_repository, s.occurred_at AS source_at
    FROM events f JOIN events s ON s.error = f.error AND s.repository != f.repository
        AND s.occurred_at < f.occurred_at AND s.occurred_at >= f.occurred_at - INTERVAL 6 HOURS
    QUALIFY row_number() OVER (PARTITION BY f.failure_id ORDER BY s.occurred_at DESC, s.repository) = 1
)
SELECT source_repository, repository, count(*) AS failure_count, count(DISTINCT error) AS error_count,
    avg((epoch_us(occurred_at) - epoch_us(source_at)) / 1e6) AS mean_delay_seconds
FROM sources GROUP BY source_repository, repository
