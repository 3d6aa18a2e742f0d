WITH e AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, user_id::BIGINT AS user_id
  FROM people WHERE email IS NOT NULL AND user_id IS NOT NULL)
SELECT email, count(*)::BIGINT AS n_users, list_sort(list(user_id)) AS user_ids
FROM e WHERE email <> '' GROUP BY email HAVING count(*) >= 2
