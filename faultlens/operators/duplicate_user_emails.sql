-- E-mail addresses, ignoring case, that more than one user holds.
SELECT lower(email) AS email_key, count(*)::BIGINT AS user_count, list(id ORDER BY id) AS user_ids
FROM users GROUP BY lower(email) HAVING count(*) >= 2
