SELECT d.department_id::BIGINT AS department_id, coalesce(c.n, 0)::BIGINT AS n_sessions,
       coalesce(c.n, 0) = 0 AS deletable
FROM (SELECT DISTINCT department_id FROM departments WHERE department_id IS NOT NULL) d
LEFT JOIN (SELECT department_id, count(*) AS n FROM sessions GROUP BY department_id) c
  ON c.department_id = d.department_id
