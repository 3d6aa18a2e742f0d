WITH graded AS (SELECT DISTINCT user_id, session_id, grade FROM grades),
names AS (SELECT user_id, min(first_name) AS first_name, min(last_name) AS last_name FROM people GROUP BY user_id),
found AS (
    SELECT g.*, s.title, d.name AS department, s.start_time
    FROM graded g LEFT JOIN sessions s ON s.session_id = g.session_id
    LEFT JOIN departments d ON d.department_id = s.department_id)
SELECT f.user_id, any_value(n.first_name) AS first_name, any_value(n.last_name) AS last_name,
       count(DISTINCT session_id) FILTER (WHERE grade IS NOT NULL) AS n_sessions, avg(grade) AS mean_grade,
       coalesce(list(row(session_id, title, department, start_time, grade)
                     ORDER BY start_time NULLS LAST, session_id NULLS FIRST, grade) FILTER (WHERE grade IS NOT NULL), []) AS entries
FROM found f LEFT JOIN names n ON n.user_id = f.user_id
GROUP BY f.user_id
