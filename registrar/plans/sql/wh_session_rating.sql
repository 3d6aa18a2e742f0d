SELECT session_id::BIGINT AS session_id, user_id::BIGINT AS student_id, rating::BIGINT AS rating FROM session_ratings
