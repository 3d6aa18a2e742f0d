SELECT user_id::BIGINT AS student_id, session_id::BIGINT AS session_id, grade::BIGINT AS grade FROM grades
