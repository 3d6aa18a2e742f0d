WITH c AS (
  SELECT 'people' AS table_name, 'first_name' AS column_name, 'too_long' AS rule, count(*) FILTER (WHERE length(rtrim(first_name, ' ')) > 100) AS n FROM people
  UNION ALL SELECT 'people', 'last_name', 'too_long', count(*) FILTER (WHERE length(rtrim(last_name, ' ')) > 100) FROM people
  UNION ALL SELECT 'people', 'email', 'too_long', count(*) FILTER (WHERE length(rtrim(email, ' ')) > 256) FROM people
  UNION ALL SELECT 'people', 'gender', 'too_long', count(*) FILTER (WHERE length(rtrim(gender, ' ')) > 1) FROM people
  UNION ALL SELECT 'people', 'biography', 'too_long', count(*) FILTER (WHERE length(rtrim(biography, ' ')) > 300) FROM people
  UNION ALL SELECT 'people', 'password', 'too_long', count(*) FILTER (WHERE length(rtrim(password, ' ')) > 300) FROM people
  UNION ALL SELECT 'staff', 'phone_number', 'too_long', count(*) FILTER (WHERE length(rtrim(phone_number, ' ')) > 20) FROM staff
  UNION ALL SELECT 'staff', 'title', 'too_long', count(*) FILTER (WHERE length(rtrim(title, ' ')) > 255) FROM staff
  UNION ALL SELECT 'staff', 'role', 'too_long', count(*) FILTER (WHERE length(rtrim(role, ' ')) > 1) FROM staff
  UNION ALL SELECT 'teachers', 'credentials', 'too_long', count(*) FILTER (WHERE length(rtrim(credentials, ' ')) > 256) FROM teachers
  UNION ALL SELECT 'rooms', 'type', 'too_long', count(*) FILTER (WHERE length(rtrim(type, ' ')) > 30) FROM rooms
  UNION ALL SELECT 'departments', 'name', 'too_long', count(*) FILTER (WHERE length(rtrim(name, ' ')) > 50) FROM departments
  UNION ALL SELECT 'sessions', 'title', 'too_long', count(*) FILTER (WHERE length(rtrim(title, ' ')) > 50) FROM sessions
  UNION ALL SELECT 'sessions', 'description', 'too_long', count(*) FILTER (WHERE length(rtrim(description, ' ')) > 300) FROM sessions
  UNION ALL SELECT 'sessions', 'difficulty_level', 'too_long', count(*) FILTER (WHERE length(rtrim(difficulty_level, ' ')) > 25) FROM sessions
  UNION ALL SELECT 'sessions', 'keywords', 'too_long', count(*) FILTER (WHERE length(rtrim(keywords, ' ')) > 256) FROM sessions
  UNION ALL SELECT 'rooms', 'room_id', 'out_of_smallint', count(*) FILTER (WHERE room_id NOT BETWEEN -32768 AND 32767) FROM rooms
  UNION ALL SELECT 'rooms', 'school_id', 'out_of_smallint', count(*) FILTER (WHERE school_id NOT BETWEEN -32768 AND 32767) FROM rooms
  UNION ALL SELECT 'rooms', 'floor', 'out_of_smallint', count(*) FILTER (WHERE floor NOT BETWEEN -32768 AND 32767) FROM rooms
  UNION ALL SELECT 'rooms', 'door_number', 'out_of_smallint', count(*) FILTER (WHERE door_number NOT BETWEEN -32768 AND 32767) FROM rooms
  UNION ALL SELECT 'teacher_ratings', 'rating', 'out_of_smallint', count(*) FILTER (WHERE rating NOT BETWEEN -32768 AND 32767) FROM teacher_ratings
  UNION ALL SELECT 'grades', 'grade', 'out_of_smallint', count(*) FILTER (WHERE grade NOT BETWEEN -32768 AND 32767) FROM grades)
SELECT table_name, column_name, rule, n::BIGINT AS n_rows FROM c WHERE n > 0
