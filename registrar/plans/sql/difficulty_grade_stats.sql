SELECT lower(trim(s.difficulty_level)) AS level, count(*)::BIGINT AS n_grades, avg(g.grade)::DOUBLE AS avg_grade,
       min(g.grade)::INT AS min_grade, max(g.grade)::INT AS max_grade
FROM grades g JOIN sessions s ON s.session_id = g.session_id
WHERE g.grade IS NOT NULL GROUP BY 1
