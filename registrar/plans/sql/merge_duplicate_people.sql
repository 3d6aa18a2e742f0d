-- people linked by equal emails take their smallest id; label propagation, 32 rounds (one hop per round)
WITH RECURSIVE
e AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, user_id
  FROM people WHERE email IS NOT NULL AND user_id IS NOT NULL),
it(n, user_id, label) AS (
  SELECT 0, user_id, user_id FROM (SELECT DISTINCT user_id FROM e WHERE email <> '')
  UNION ALL
  SELECT n + 1, user_id, min(m) FROM (
    SELECT it.n, e.user_id, min(it.label) OVER (PARTITION BY e.email) AS m
    FROM it JOIN e ON e.user_id = it.user_id AND e.email <> '' WHERE it.n < 32)
  GROUP BY n, user_id),
replaced AS (SELECT user_id, label AS kept_user_id FROM it WHERE n = 32 AND user_id <> label),
uses AS (
  SELECT user_id FROM staff UNION ALL SELECT user_id FROM teachers UNION ALL SELECT user_id FROM departments
  UNION ALL SELECT user_id FROM grades UNION ALL SELECT user_id FROM session_ratings
  UNION ALL SELECT user_id FROM room_signups UNION ALL SELECT user_id FROM teacher_ratings
  UNION ALL SELECT teacher_id FROM teacher_ratings)
SELECT r.user_id::BIGINT AS user_id, r.kept_user_id::BIGINT AS kept_user_id,
       (SELECT count(*) FROM people p WHERE p.user_id = r.user_id)::BIGINT AS n_people_rows,
       (SELECT count(*) FROM uses u WHERE u.user_id = r.user_id)::BIGINT AS n_references
FROM replaced r
