SELECT s.user_id::BIGINT AS user_id, s.room_id::BIGINT AS room_id, s.datetime, b.session_id::BIGINT AS session_id
FROM room_signups s
LEFT JOIN session_bookings b
  ON b.room_id = s.room_id AND b.start_time <= s.datetime AND s.datetime < b.end_time
