SELECT teacher_id::BIGINT AS teacher_id, count(*)::BIGINT AS n_ratings,
       count(DISTINCT user_id)::BIGINT AS n_raters, avg(rating)::DOUBLE AS avg_rating,
       min(rating)::INT AS min_rating, max(rating)::INT AS max_rating
FROM teacher_ratings
WHERE teacher_id IS NOT NULL AND rating IS NOT NULL
GROUP BY teacher_id
