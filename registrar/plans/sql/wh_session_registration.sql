WITH c AS (
  SELECT DISTINCT r.room_id FROM rooms r
  WHERE r.room_id IS NOT NULL AND (
    r.room_id IN (SELECT room_id FROM session_bookings WHERE room_id IS NOT NULL)
    OR r.room_id IN (SELECT room_id FROM room_signups WHERE room_id IS NOT NULL)
    OR r.room_id IN (SELECT room_id FROM rooms WHERE type = 'classroom')))
SELECT b.session_id::BIGINT AS session_id, c.room_id::BIGINT AS classroom_id, b.start_time, b.end_time
FROM session_bookings b LEFT JOIN c ON c.room_id = b.room_id
