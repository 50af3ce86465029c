-- Users per lower-cased e-mail domain (text after the last '@').
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(regexp_extract(email, '@([^@]*)$', 1)) END AS domain,
       count(*)::BIGINT AS user_count
FROM users GROUP BY 1
