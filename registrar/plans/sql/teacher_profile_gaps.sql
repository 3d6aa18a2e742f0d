SELECT DISTINCT t.user_id::BIGINT AS user_id, 'no_staff_row' AS problem
FROM teachers t
WHERE t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.user_id = t.user_id)
UNION ALL
SELECT DISTINCT s.user_id::BIGINT, 'no_teacher_row'
FROM staff s
WHERE s.role = 't' AND s.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM teachers t WHERE t.user_id = s.user_id)
