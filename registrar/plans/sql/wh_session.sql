SELECT session_id::BIGINT AS session_id, department_id::BIGINT AS department_id, title, description,
       difficulty_level, keywords
FROM sessions
