SELECT session_id::BIGINT AS session_id, grade::INT AS grade, count(*)::BIGINT AS n_rows
FROM grades WHERE grade IS NOT NULL GROUP BY session_id, grade
