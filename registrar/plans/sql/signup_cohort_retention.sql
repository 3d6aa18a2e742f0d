WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', datetime)::DATE AS month FROM room_signups
  WHERE user_id IS NOT NULL AND datetime IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, m.month) AS month_offset, count(*) AS n
  FROM m JOIN f USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset::INT AS month_offset, a.n::BIGINT AS n_students,
       s.cohort_size::BIGINT AS cohort_size, (a.n / s.cohort_size)::DOUBLE AS retention
FROM a JOIN s USING (cohort_month)
