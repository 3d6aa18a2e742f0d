SELECT user_id::BIGINT AS student_id, teacher_id::BIGINT AS teacher_id, rating::BIGINT AS rating FROM teacher_ratings
