-- The share of outages still open after each hour, per failure type and overall; open outages count while they last.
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
),
lasting AS (
    SELECT coalesce(failure_types, []) AS failure_types, recovered_at IS NOT NULL AS ended,
        (epoch_us(coalesce(recovered_at, (SELECT max(started_at) FROM ci_runs))) - epoch_us(started_at)) // 3600000000 AS hours
    FROM outages LEFT JOIN types USING (repository, spell) WHERE failed_runs > 0
),
each AS (
    SELECT unnest(list_append(failure_types, NULL)) AS failure_type, hours, ended FROM lasting
),
hourly AS (
    SELECT failure_type, hours, count(*) AS n, count(*) FILTER (ended) AS recovered FROM each GROUP BY ALL
),
risky AS (
    SELECT *, sum(n) OVER (PARTITION BY failure_type ORDER BY hours DESC)::BIGINT AS at_risk FROM hourly
)
SELECT failure_type, hours, at_risk, recovered,
    product(1 - recovered / at_risk) OVER (PARTITION BY failure_type ORDER BY hours) AS open_share
FROM risky WHERE recovered > 0
