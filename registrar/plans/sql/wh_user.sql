SELECT user_id::BIGINT AS user_id, first_name, last_name, email, gender, biography, password,
       CASE WHEN is_employee THEN 'worker' WHEN NOT is_employee THEN 'student' END AS status
FROM people
