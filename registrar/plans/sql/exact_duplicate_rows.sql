WITH c AS (
  SELECT 'rooms' AS table_name, (SELECT count(*) FROM rooms) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM rooms)) AS d
  UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM (SELECT DISTINCT * FROM departments))
  UNION ALL SELECT 'people', (SELECT count(*) FROM people), (SELECT count(*) FROM (SELECT DISTINCT * FROM people))
  UNION ALL SELECT 'staff', (SELECT count(*) FROM staff), (SELECT count(*) FROM (SELECT DISTINCT * FROM staff))
  UNION ALL SELECT 'teachers', (SELECT count(*) FROM teachers), (SELECT count(*) FROM (SELECT DISTINCT * FROM teachers))
  UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions), (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions))
  UNION ALL SELECT 'session_bookings', (SELECT count(*) FROM session_bookings), (SELECT count(*) FROM (SELECT DISTINCT * FROM session_bookings))
  UNION ALL SELECT 'room_signups', (SELECT count(*) FROM room_signups), (SELECT count(*) FROM (SELECT DISTINCT * FROM room_signups))
  UNION ALL SELECT 'grades', (SELECT count(*) FROM grades), (SELECT count(*) FROM (SELECT DISTINCT * FROM grades))
  UNION ALL SELECT 'session_ratings', (SELECT count(*) FROM session_ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM session_ratings))
  UNION ALL SELECT 'teacher_ratings', (SELECT count(*) FROM teacher_ratings), (SELECT count(*) FROM (SELECT DISTINCT * FROM teacher_ratings)))
SELECT table_name, n::BIGINT AS n_rows, d::BIGINT AS n_distinct_rows, (n - d)::BIGINT AS n_extra FROM c
