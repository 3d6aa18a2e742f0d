SELECT DISTINCT p.user_id::BIGINT AS user_id
FROM people p
WHERE p.is_employee = false AND p.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM grades g WHERE g.user_id = p.user_id)
