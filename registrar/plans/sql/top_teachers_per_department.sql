WITH stats AS (
  SELECT teacher_id, count(*) AS n, avg(rating) AS a FROM teacher_ratings
  WHERE teacher_id IS NOT NULL AND rating IS NOT NULL GROUP BY teacher_id HAVING count(*) >= 5),
dept AS (
  SELECT user_id, min(department_id) AS d FROM people WHERE department_id IS NOT NULL GROUP BY user_id),
ranked AS (
  SELECT dept.d AS department_id, stats.teacher_id, stats.a, stats.n,
         row_number() OVER (PARTITION BY dept.d ORDER BY stats.a DESC, stats.n DESC, stats.teacher_id) AS pos
  FROM stats JOIN dept ON dept.user_id = stats.teacher_id)
SELECT department_id::BIGINT AS department_id, pos::INT AS position, teacher_id::BIGINT AS teacher_id,
       a::DOUBLE AS avg_rating, n::BIGINT AS n_ratings
FROM ranked WHERE pos <= 3
