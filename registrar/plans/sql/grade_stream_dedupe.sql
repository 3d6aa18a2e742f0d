SELECT DISTINCT user_id::BIGINT AS user_id, session_id::BIGINT AS session_id, grade::INT AS grade FROM grades
