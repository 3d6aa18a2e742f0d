SELECT user_id::BIGINT AS user_id, count(*)::BIGINT AS n_grades,
       count(DISTINCT session_id)::BIGINT AS n_sessions, avg(grade)::DOUBLE AS avg_grade
FROM grades WHERE grade IS NOT NULL GROUP BY user_id
