-- Error messages with a wildcard for every word that fewer than one in a hundred failures has at its place.
WITH firsts AS (
    SELECT * FROM failures QUALIFY row_number() OVER (PARTITION BY failure_id ORDER BY ingested_at) = 1
),
signed AS (
    SELECT failure_id, repository, failure_type,
        trim(regexp_replace(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '0', 'g'),
            '[\t\x0B-\x0D ]+', ' ', 'g'), ' ') AS signature
    FROM firsts WHERE error_message IS NOT NULL
),
words AS (
    SELECT failure_id, signature, len(w) AS length, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT *, string_split(signature, ' ') AS w FROM signed)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY length, place, word) AS n FROM words
),
templates AS (
    SELECT failure_id, string_agg(CASE WHEN signature = '' OR n * 100 >= (SELECT count(*) FROM signed) THEN word ELSE '*' END, ' ' ORDER BY place) AS template
    FROM counted GROUP BY failure_id
)
SELECT template, count(*) AS failure_count, count(DISTINCT signature) AS signature_count, count(DISTINCT repository) AS repository_count,
    coalesce(list_sort(list(DISTINCT failure_type) FILTER (failure_type IS NOT NULL)), []) AS failure_types
FROM signed JOIN templates USING (failure_id) GROUP BY template
