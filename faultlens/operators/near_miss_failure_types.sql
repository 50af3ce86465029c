-- Stored failure types that equal a catalog key once surrounding white space and letter case are ignored.
WITH folded_rows AS (
    SELECT failure_type, count(*)::BIGINT AS row_count,
           lower(regexp_replace(failure_type,
                 '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
                 '', 'g')) AS fold
    FROM failures
    WHERE failure_type IS NOT NULL AND failure_type NOT IN (SELECT failure_type FROM fault_catalog)
    GROUP BY failure_type
)
SELECT r.failure_type, c.failure_type AS catalog_type, r.row_count
FROM folded_rows r
JOIN fault_catalog c
  ON r.fold = lower(regexp_replace(c.failure_type,
        '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g'))
