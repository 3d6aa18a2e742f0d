SELECT 'sessions' AS source, session_id::BIGINT AS session_id, NULL::BIGINT AS room_id, start_time, end_time,
       CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time' ELSE 'end_not_after_start' END AS problem
FROM sessions WHERE start_time IS NULL OR end_time IS NULL OR end_time <= start_time
UNION ALL
SELECT 'session_bookings', session_id::BIGINT, room_id::BIGINT, start_time, end_time,
       CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time' ELSE 'end_not_after_start' END
FROM session_bookings WHERE start_time IS NULL OR end_time IS NULL OR end_time <= start_time
