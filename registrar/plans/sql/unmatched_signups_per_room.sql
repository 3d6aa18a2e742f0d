WITH s AS (
  SELECT room_id, datetime, count(*) AS n FROM room_signups
  WHERE room_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
f AS (
  SELECT s.room_id, s.n, EXISTS (
    SELECT 1 FROM session_bookings b
    WHERE b.room_id = s.room_id AND b.start_time <= s.datetime AND s.datetime < b.end_time) AS covered
  FROM s)
SELECT room_id::BIGINT AS room_id, sum(n)::BIGINT AS n_signups,
       coalesce(sum(n) FILTER (WHERE NOT covered), 0)::BIGINT AS n_unmatched,
       (coalesce(sum(n) FILTER (WHERE NOT covered), 0) / sum(n))::DOUBLE AS unmatched_share
FROM f GROUP BY room_id
