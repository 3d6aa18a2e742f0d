WITH d AS (
  SELECT room_id, datetime::DATE AS day, count(*) AS n_day FROM room_signups
  WHERE room_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT room_id::BIGINT AS room_id, day, n_day::BIGINT AS n_day,
       sum(n_day) OVER (PARTITION BY room_id ORDER BY day
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS n_7d
FROM d
