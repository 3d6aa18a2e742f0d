SELECT s.department_id::BIGINT AS department_id, count(*)::BIGINT AS n_grades,
       count(DISTINCT g.user_id)::BIGINT AS n_students, count(DISTINCT g.session_id)::BIGINT AS n_sessions,
       avg(g.grade)::DOUBLE AS avg_grade
FROM grades g JOIN sessions s ON s.session_id = g.session_id
WHERE g.grade IS NOT NULL
GROUP BY s.department_id
