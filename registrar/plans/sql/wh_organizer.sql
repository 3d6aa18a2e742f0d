SELECT DISTINCT user_id::BIGINT AS user_id FROM staff WHERE user_id IS NOT NULL AND role = 'o'
