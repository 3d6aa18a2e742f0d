WITH u AS (SELECT DISTINCT user_id FROM people WHERE user_id IS NOT NULL),
g AS (SELECT user_id, count(*) AS n FROM grades GROUP BY user_id),
sr AS (SELECT user_id, count(*) AS n FROM session_ratings GROUP BY user_id),
tr AS (SELECT user_id, count(*) AS n FROM teacher_ratings GROUP BY user_id),
s AS (SELECT user_id, count(*) AS n FROM room_signups GROUP BY user_id)
SELECT u.user_id::BIGINT AS user_id, coalesce(g.n, 0)::BIGINT AS n_grades,
       coalesce(sr.n, 0)::BIGINT AS n_session_ratings, coalesce(tr.n, 0)::BIGINT AS n_teacher_ratings,
       coalesce(s.n, 0)::BIGINT AS n_signups,
       coalesce(g.n, 0) + coalesce(sr.n, 0) + coalesce(tr.n, 0) + coalesce(s.n, 0) = 0 AS deletable
FROM u LEFT JOIN g ON g.user_id = u.user_id LEFT JOIN sr ON sr.user_id = u.user_id
LEFT JOIN tr ON tr.user_id = u.user_id LEFT JOIN s ON s.user_id = u.user_id
