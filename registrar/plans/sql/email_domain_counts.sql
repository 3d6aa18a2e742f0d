WITH e AS (
  SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS em
  FROM people WHERE email IS NOT NULL)
SELECT CASE WHEN strpos(em, '@') > 0 THEN regexp_extract(em, '[^@]*$') ELSE '' END AS domain,
       count(DISTINCT user_id)::BIGINT AS n_users
FROM e GROUP BY 1
