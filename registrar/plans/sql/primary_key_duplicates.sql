WITH k AS (
  SELECT 'rooms' AS table_name, [room_id::BIGINT] AS key_values, count(*) AS n_rows, count(DISTINCT rooms) AS n_distinct_rows
  FROM rooms WHERE room_id IS NOT NULL GROUP BY room_id
  UNION ALL SELECT 'departments', [department_id::BIGINT], count(*), count(DISTINCT departments)
  FROM departments WHERE department_id IS NOT NULL GROUP BY department_id
  UNION ALL SELECT 'people', [user_id::BIGINT], count(*), count(DISTINCT people)
  FROM people WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'teachers', [user_id::BIGINT], count(*), count(DISTINCT teachers)
  FROM teachers WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'sessions', [session_id::BIGINT], count(*), count(DISTINCT sessions)
  FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id
  UNION ALL SELECT 'session_bookings', [session_id::BIGINT, room_id::BIGINT], count(*), count(DISTINCT session_bookings)
  FROM session_bookings WHERE session_id IS NOT NULL AND room_id IS NOT NULL GROUP BY session_id, room_id
  UNION ALL SELECT 'room_signups', [user_id::BIGINT, room_id::BIGINT], count(*), count(DISTINCT room_signups)
  FROM room_signups WHERE user_id IS NOT NULL AND room_id IS NOT NULL GROUP BY user_id, room_id
  UNION ALL SELECT 'grades', [user_id::BIGINT, session_id::BIGINT], count(*), count(DISTINCT grades)
  FROM grades WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
  UNION ALL SELECT 'session_ratings', [session_id::BIGINT, user_id::BIGINT], count(*), count(DISTINCT session_ratings)
  FROM session_ratings WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id, user_id
  UNION ALL SELECT 'teacher_ratings', [user_id::BIGINT, teacher_id::BIGINT], count(*), count(DISTINCT teacher_ratings)
  FROM teacher_ratings WHERE user_id IS NOT NULL AND teacher_id IS NOT NULL GROUP BY user_id, teacher_id)
SELECT table_name, key_values, n_rows::BIGINT AS n_rows, n_distinct_rows::BIGINT AS n_distinct_rows
FROM k WHERE n_rows > 1
