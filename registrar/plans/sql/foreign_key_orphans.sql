-- orphan rows and values of each declared reference
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/school_table.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'school_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 256 THEN 'location'
         WHEN NOT length(rtrim(f[3], ' ')) <= 50 THEN 'name' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'school_id,location,name')),
schools AS (SELECT TRY_CAST(f[1] AS INTEGER) AS k FROM p WHERE reason IS NULL)
SELECT 'rooms' AS child_table, 'school_id' AS child_column, 'school' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.school_id)::BIGINT AS n_orphan_values
FROM rooms c WHERE c.school_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schools x WHERE x.k = c.school_id)
UNION ALL
SELECT 'sessions' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.department_id)::BIGINT AS n_orphan_values
FROM sessions c WHERE c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments x WHERE x.department_id = c.department_id)
UNION ALL
SELECT 'session_ratings' AS child_table, 'session_id' AS child_column, 'sessions' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.session_id)::BIGINT AS n_orphan_values
FROM session_ratings c WHERE c.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions x WHERE x.session_id = c.session_id)
UNION ALL
SELECT 'session_ratings' AS child_table, 'user_id' AS child_column, 'people' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.user_id)::BIGINT AS n_orphan_values
FROM session_ratings c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people x WHERE x.user_id = c.user_id)
UNION ALL
SELECT 'session_bookings' AS child_table, 'room_id' AS child_column, 'rooms' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.room_id)::BIGINT AS n_orphan_values
FROM session_bookings c WHERE c.room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms x WHERE x.room_id = c.room_id)
UNION ALL
SELECT 'session_bookings' AS child_table, 'session_id' AS child_column, 'sessions' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.session_id)::BIGINT AS n_orphan_values
FROM session_bookings c WHERE c.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions x WHERE x.session_id = c.session_id)
UNION ALL
SELECT 'grades' AS child_table, 'session_id' AS child_column, 'sessions' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.session_id)::BIGINT AS n_orphan_values
FROM grades c WHERE c.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions x WHERE x.session_id = c.session_id)
UNION ALL
SELECT 'grades' AS child_table, 'user_id' AS child_column, 'people' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.user_id)::BIGINT AS n_orphan_values
FROM grades c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people x WHERE x.user_id = c.user_id)
UNION ALL
SELECT 'room_signups' AS child_table, 'room_id' AS child_column, 'rooms' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.room_id)::BIGINT AS n_orphan_values
FROM room_signups c WHERE c.room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms x WHERE x.room_id = c.room_id)
UNION ALL
SELECT 'room_signups' AS child_table, 'user_id' AS child_column, 'people' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.user_id)::BIGINT AS n_orphan_values
FROM room_signups c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people x WHERE x.user_id = c.user_id)
UNION ALL
SELECT 'teacher_ratings' AS child_table, 'teacher_id' AS child_column, 'teachers' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.teacher_id)::BIGINT AS n_orphan_values
FROM teacher_ratings c WHERE c.teacher_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teachers x WHERE x.user_id = c.teacher_id)
UNION ALL
SELECT 'teacher_ratings' AS child_table, 'user_id' AS child_column, 'people' AS parent_table,
       count(*)::BIGINT AS n_orphan_rows, count(DISTINCT c.user_id)::BIGINT AS n_orphan_values
FROM teacher_ratings c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM people x WHERE x.user_id = c.user_id)
