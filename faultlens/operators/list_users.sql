-- All users in id order, numbered from 1.
SELECT id, name, email, row_number() OVER (ORDER BY id)::BIGINT AS position FROM users
