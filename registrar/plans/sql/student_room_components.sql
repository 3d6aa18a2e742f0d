-- label propagation over student-moment links, 64 rounds (one hop per round)
WITH RECURSIVE
e AS (
  SELECT DISTINCT user_id, room_id, datetime FROM room_signups
  WHERE user_id IS NOT NULL AND room_id IS NOT NULL AND datetime IS NOT NULL),
it(n, user_id, label) AS (
  SELECT 0, user_id, user_id FROM (SELECT DISTINCT user_id FROM e)
  UNION ALL
  SELECT n + 1, user_id, min(m) FROM (
    SELECT it.n, e.user_id, min(it.label) OVER (PARTITION BY e.room_id, e.datetime) AS m
    FROM it JOIN e ON e.user_id = it.user_id WHERE it.n < 64)
  GROUP BY n, user_id),
final AS (SELECT user_id, label FROM it WHERE n = 64)
SELECT f.user_id::BIGINT AS user_id, f.label::BIGINT AS component_id, s.n::BIGINT AS component_size
FROM final f JOIN (SELECT label, count(*) AS n FROM final GROUP BY label) s USING (label)
