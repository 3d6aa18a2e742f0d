WITH r AS (
  SELECT session_id, count(*) AS n, avg(rating) AS a
  FROM session_ratings WHERE rating IS NOT NULL GROUP BY session_id)
SELECT r.session_id::BIGINT AS session_id, s.title, r.n::BIGINT AS n_ratings, r.a::DOUBLE AS avg_rating
FROM r LEFT JOIN sessions s ON s.session_id = r.session_id
