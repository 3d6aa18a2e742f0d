SELECT date_trunc('month', datetime)::DATE AS month, count(*)::BIGINT AS n_signups,
       count(DISTINCT user_id)::BIGINT AS n_students, count(DISTINCT room_id)::BIGINT AS n_rooms
FROM room_signups WHERE datetime IS NOT NULL GROUP BY 1
