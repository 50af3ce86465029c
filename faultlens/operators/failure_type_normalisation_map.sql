-- The catalogued type of every stored failure type, found exactly, folded or over an alias.
WITH texts AS (
    SELECT failure_type AS t FROM failures UNION SELECT failure_type FROM fault_catalog
    UNION SELECT alias FROM failure_type_aliases UNION SELECT failure_type FROM failure_type_aliases
),
folds AS (
    SELECT t, lower(regexp_replace(t,
        '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')) AS fold
    FROM texts WHERE t IS NOT NULL
),
keys AS (
    SELECT fold, min(failure_type) AS key FROM fault_catalog JOIN folds ON t = failure_type GROUP BY fold
),
named AS (
    SELECT a.fold, min(k.key) AS key
    FROM failure_type_aliases x JOIN folds a ON a.t = x.alias JOIN folds b ON b.t = x.failure_type JOIN keys k ON k.fold = b.fold
    GROUP BY a.fold
),
stored AS (
    SELECT failure_type, count(*) AS row_count FROM failures WHERE failure_type IS NOT NULL GROUP BY failure_type
)
SELECT s.failure_type, coalesce(c.failure_type, k.key, n.key) AS normalised_type,
    CASE WHEN c.failure_type IS NOT NULL THEN 'exact' WHEN k.key IS NOT NULL THEN 'folded'
        WHEN n.key IS NOT NULL THEN 'alias' ELSE 'none' END AS rule,
    row_count
FROM stored s JOIN folds f ON f.t = s.failure_type
LEFT JOIN fault_catalog c ON c.failure_type = s.failure_type
LEFT JOIN keys k ON k.fold = f.fold
LEFT JOIN named n ON n.fold = f.fold
