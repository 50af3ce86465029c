-- Rows and distinct failures per stored failure type, flagged when the catalog knows the type.
SELECT f.failure_type,
       count(*)::BIGINT AS row_count,
       count(DISTINCT f.failure_id)::BIGINT AS failure_count,
       coalesce(bool_or(c.failure_type IS NOT NULL), false) AS catalogued
FROM failures f
LEFT JOIN fault_catalog c ON f.failure_type = c.failure_type
GROUP BY f.failure_type
