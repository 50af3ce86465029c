-- The twenty repositories with the most distinct failures, with their run counts and share.
WITH per_repo AS (
    SELECT repository, count(DISTINCT failure_id)::BIGINT AS failure_count, count(DISTINCT run_id)::BIGINT AS run_count
    FROM failures
    GROUP BY repository
), total AS (
    SELECT count(DISTINCT failure_id) AS n FROM failures
), ranked AS (
    SELECT repository, failure_count, run_count, failure_count / total.n AS share,
           row_number() OVER (ORDER BY failure_count DESC, repository ASC)::BIGINT AS repository_rank
    FROM per_repo, total
)
SELECT * FROM ranked WHERE repository_rank <= 20
