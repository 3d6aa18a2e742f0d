WITH t AS (SELECT user_id, min(credentials) AS credentials FROM teachers WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, min(title) AS title FROM staff WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT user_id, min(department_id) AS department_id FROM people WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT t.user_id::BIGINT AS user_id, s.title, t.credentials, p.department_id::BIGINT AS department_id
FROM t LEFT JOIN s ON s.user_id = t.user_id LEFT JOIN p ON p.user_id = t.user_id
