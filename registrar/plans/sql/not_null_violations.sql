WITH c AS (
  SELECT 'rooms' AS table_name, 'room_id' AS column_name, count(*) FILTER (WHERE room_id IS NULL) AS n FROM rooms
  UNION ALL SELECT 'rooms', 'school_id', count(*) FILTER (WHERE school_id IS NULL) FROM rooms
  UNION ALL SELECT 'rooms', 'floor', count(*) FILTER (WHERE floor IS NULL) FROM rooms
  UNION ALL SELECT 'rooms', 'door_number', count(*) FILTER (WHERE door_number IS NULL) FROM rooms
  UNION ALL SELECT 'departments', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM departments
  UNION ALL SELECT 'people', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM people
  UNION ALL SELECT 'teachers', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM teachers
  UNION ALL SELECT 'sessions', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'title', count(*) FILTER (WHERE title IS NULL) FROM sessions
  UNION ALL SELECT 'session_bookings', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM session_bookings
  UNION ALL SELECT 'session_bookings', 'room_id', count(*) FILTER (WHERE room_id IS NULL) FROM session_bookings
  UNION ALL SELECT 'session_bookings', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM session_bookings
  UNION ALL SELECT 'session_bookings', 'end_time', count(*) FILTER (WHERE end_time IS NULL) FROM session_bookings
  UNION ALL SELECT 'room_signups', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM room_signups
  UNION ALL SELECT 'room_signups', 'room_id', count(*) FILTER (WHERE room_id IS NULL) FROM room_signups
  UNION ALL SELECT 'room_signups', 'datetime', count(*) FILTER (WHERE datetime IS NULL) FROM room_signups
  UNION ALL SELECT 'grades', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM grades
  UNION ALL SELECT 'grades', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM grades
  UNION ALL SELECT 'grades', 'grade', count(*) FILTER (WHERE grade IS NULL) FROM grades
  UNION ALL SELECT 'session_ratings', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM session_ratings
  UNION ALL SELECT 'session_ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM session_ratings
  UNION ALL SELECT 'session_ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM session_ratings
  UNION ALL SELECT 'teacher_ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM teacher_ratings
  UNION ALL SELECT 'teacher_ratings', 'teacher_id', count(*) FILTER (WHERE teacher_id IS NULL) FROM teacher_ratings
  UNION ALL SELECT 'teacher_ratings', 'rating', count(*) FILTER (WHERE rating IS NULL) FROM teacher_ratings)
SELECT table_name, column_name, n::BIGINT AS n_null FROM c WHERE n > 0
