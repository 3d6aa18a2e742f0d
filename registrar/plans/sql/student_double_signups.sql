WITH d AS (
  SELECT DISTINCT user_id::BIGINT AS user_id, datetime, room_id::BIGINT AS room_id FROM room_signups
  WHERE room_id IS NOT NULL AND datetime IS NOT NULL)
SELECT user_id, datetime, count(*)::BIGINT AS n_rooms, list_sort(list(room_id)) AS room_ids
FROM d GROUP BY user_id, datetime HAVING count(*) >= 2
