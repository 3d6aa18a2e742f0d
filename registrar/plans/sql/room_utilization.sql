WITH ids AS (SELECT DISTINCT room_id FROM rooms WHERE room_id IS NOT NULL),
b AS (
  SELECT room_id, count(*) AS n_bookings,
         sum(CASE WHEN end_time > start_time THEN (epoch_us(end_time) - epoch_us(start_time)) // 60000000 END) AS mins
  FROM session_bookings WHERE room_id IS NOT NULL GROUP BY room_id),
s AS (
  SELECT room_id, count(*) AS n_signups, count(DISTINCT user_id) AS n_students
  FROM room_signups WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT ids.room_id::BIGINT AS room_id, coalesce(b.n_bookings, 0)::BIGINT AS n_bookings,
       coalesce(b.mins, 0)::BIGINT AS booked_minutes, coalesce(s.n_signups, 0)::BIGINT AS n_signups,
       coalesce(s.n_students, 0)::BIGINT AS n_students
FROM ids LEFT JOIN b ON b.room_id = ids.room_id LEFT JOIN s ON s.room_id = ids.room_id
