SELECT s.user_id::BIGINT AS user_id, s.room_id::BIGINT AS room_id, s.datetime,
       CASE WHEN um AND rm THEN 'both' WHEN um THEN 'user' ELSE 'room' END AS missing
FROM (
  SELECT s.*,
         s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people p WHERE p.user_id = s.user_id) AS um,
         s.room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.room_id = s.room_id) AS rm
  FROM room_signups s) s
WHERE um OR rm
