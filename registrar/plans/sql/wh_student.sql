SELECT user_id::BIGINT AS user_id, department_id::BIGINT AS department_id FROM people WHERE is_employee = false
