SELECT department_id::BIGINT AS department_id, name, user_id::BIGINT AS organizer_id FROM departments
