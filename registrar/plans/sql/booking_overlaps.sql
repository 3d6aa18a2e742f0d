WITH d AS (
  SELECT DISTINCT session_id, room_id, start_time, end_time FROM session_bookings
  WHERE room_id IS NOT NULL AND end_time > start_time)
SELECT a.room_id::BIGINT AS room_id, a.session_id::BIGINT AS session_id_a, a.start_time AS start_a,
       a.end_time AS end_a, b.session_id::BIGINT AS session_id_b, b.start_time AS start_b, b.end_time AS end_b
FROM d a JOIN d b
  ON a.room_id = b.room_id AND a.start_time < b.end_time AND b.start_time < a.end_time
 AND (a.start_time < b.start_time
      OR (a.start_time = b.start_time AND (a.session_id < b.session_id
          OR (a.session_id = b.session_id AND a.end_time < b.end_time))))
