-- Stored failure types (null included) that match no catalog key exactly, with their weight.
SELECT failure_type, count(*)::BIGINT AS row_count,
       count(DISTINCT (failure_stage, severity))::BIGINT AS profile_count
FROM failures
WHERE failure_type IS NULL OR failure_type NOT IN (SELECT failure_type FROM fault_catalog)
GROUP BY failure_type
