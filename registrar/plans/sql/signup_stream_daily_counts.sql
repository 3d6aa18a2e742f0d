SELECT room_id::BIGINT AS room_id, datetime::DATE AS day, count(*)::BIGINT AS n_signups,
       count(DISTINCT user_id)::BIGINT AS n_students
FROM room_signups WHERE room_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
