SELECT teacher_id::BIGINT AS teacher_id, count(*)::BIGINT AS n_ratings, avg(rating)::DOUBLE AS avg_rating
FROM teacher_ratings WHERE teacher_id IS NOT NULL AND rating IS NOT NULL GROUP BY teacher_id
