WITH m AS (
  SELECT DISTINCT b.session_id, s.user_id
  FROM room_signups s
  JOIN session_bookings b ON b.room_id = s.room_id AND b.start_time <= s.datetime AND s.datetime < b.end_time
  WHERE s.user_id IS NOT NULL),
a AS (SELECT session_id, count(*) AS n FROM m GROUP BY session_id),
nb AS (SELECT session_id, count(*) AS n FROM session_bookings GROUP BY session_id)
SELECT x.session_id::BIGINT AS session_id, coalesce(a.n, 0)::BIGINT AS n_students,
       coalesce(nb.n, 0)::BIGINT AS n_bookings
FROM (SELECT DISTINCT session_id FROM sessions) x
LEFT JOIN a ON a.session_id = x.session_id LEFT JOIN nb ON nb.session_id = x.session_id
