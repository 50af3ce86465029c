-- The ten log excerpts whose weighted word counts are closest to those of each catalogued type's messages.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
texts AS (
    SELECT error_chunk, min(chunk_id) AS chunk_id FROM log_chunks WHERE error_chunk IS NOT NULL GROUP BY error_chunk
),
chunk_terms AS (
    SELECT chunk_id, lower(word) AS word, count(*) AS n
    FROM (SELECT chunk_id, unnest(regexp_extract_all(error_chunk, '[A-Za-z]+')) AS word FROM texts)
    GROUP BY ALL
),
type_terms AS (
    SELECT failure_type, lower(word) AS word, count(*) AS n
    FROM (SELECT failure_type, unnest(regexp_extract_all(error_message, '[A-Za-z]+')) AS word
        FROM firsts SEMI JOIN fault_catalog USING (failure_type))
    GROUP BY ALL
),
rarity AS (
    SELECT word, ln(1 + (SELECT count(DISTINCT chunk_id) FROM chunk_terms) / count(*)) AS r FROM chunk_terms GROUP BY word
),
c AS (SELECT chunk_id, word, n * r AS w FROM chunk_terms JOIN rarity USING (word)),
t AS (SELECT failure_type, word, n * r AS w FROM type_terms JOIN rarity USING (word)),
cn AS (SELECT chunk_id, sqrt(sum(w * w)) AS norm FROM c GROUP BY chunk_id),
tn AS (SELECT failure_type, sqrt(sum(w * w)) AS norm FROM t GROUP BY failure_type),
alike AS (
    SELECT failure_type, chunk_id, round(sum(c.w * t.w) / (any_value(cn.norm) * any_value(tn.norm)), 6) AS similarity
    FROM c JOIN t USING (word) JOIN cn USING (chunk_id) JOIN tn USING (failure_type)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY failure_type ORDER BY similarity DESC, chunk_id) AS rank
    FROM alike WHERE similarity > 0
)
SELECT failure_type, rank, chunk_id, similarity, substring(error_chunk, 1, 300) AS error_sample
FROM ranked JOIN texts USING (chunk_id)
WHERE rank <= 10
