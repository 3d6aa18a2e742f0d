SELECT user_id::BIGINT AS user_id, min(phone_number) AS phone_number,
       coalesce(bool_or(role = 't'), false) AS is_teacher, coalesce(bool_or(role = 'o'), false) AS is_organizer
FROM staff WHERE user_id IS NOT NULL GROUP BY user_id
