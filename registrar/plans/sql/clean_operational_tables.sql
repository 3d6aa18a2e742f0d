-- each row's first class: further copy, invalid, conflicting key, orphan, kept; parents before children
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
schools AS (SELECT TRY_CAST(f[1] AS INTEGER) AS k FROM p WHERE reason IS NULL),
departments_valid AS (
  SELECT *, department_id IS NULL
         OR coalesce(length(rtrim(name, ' ')) > 50, false) AS bad
  FROM (SELECT DISTINCT * FROM departments)),
departments_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, department_id) > 1 THEN 'conflicting'
              ELSE 'kept' END AS class
  FROM departments_valid),
people_valid AS (
  SELECT *, user_id IS NULL
         OR coalesce(length(rtrim(first_name, ' ')) > 100, false)
         OR coalesce(length(rtrim(last_name, ' ')) > 100, false)
         OR coalesce(length(rtrim(email, ' ')) > 256, false)
         OR coalesce(length(rtrim(gender, ' ')) > 1, false)
         OR coalesce(length(rtrim(biography, ' ')) > 300, false)
         OR coalesce(length(rtrim(password, ' ')) > 300, false) AS bad
  FROM (SELECT DISTINCT * FROM people)),
people_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, user_id) > 1 THEN 'conflicting'
              ELSE 'kept' END AS class
  FROM people_valid),
staff_valid AS (
  SELECT *, coalesce(length(rtrim(phone_number, ' ')) > 20, false)
         OR coalesce(length(rtrim(title, ' ')) > 255, false)
         OR coalesce(length(rtrim(role, ' ')) > 1, false) AS bad
  FROM staff),
staff_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              ELSE 'kept' END AS class
  FROM staff_valid),
teachers_valid AS (
  SELECT *, user_id IS NULL
         OR coalesce(length(rtrim(credentials, ' ')) > 256, false) AS bad
  FROM (SELECT DISTINCT * FROM teachers)),
teachers_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, user_id) > 1 THEN 'conflicting'
              ELSE 'kept' END AS class
  FROM teachers_valid),
rooms_valid AS (
  SELECT *, room_id IS NULL
         OR school_id IS NULL
         OR floor IS NULL
         OR door_number IS NULL
         OR coalesce(length(rtrim(type, ' ')) > 30, false)
         OR coalesce(room_id NOT BETWEEN -32768 AND 32767, false)
         OR coalesce(school_id NOT BETWEEN -32768 AND 32767, false)
         OR coalesce(floor NOT BETWEEN -32768 AND 32767, false)
         OR coalesce(door_number NOT BETWEEN -32768 AND 32767, false) AS bad
  FROM (SELECT DISTINCT * FROM rooms)),
rooms_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, room_id) > 1 THEN 'conflicting'
              WHEN school_id NOT IN (SELECT k FROM schools) THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM rooms_valid),
sessions_valid AS (
  SELECT *, session_id IS NULL
         OR department_id IS NULL
         OR title IS NULL
         OR coalesce(length(rtrim(title, ' ')) > 50, false)
         OR coalesce(length(rtrim(description, ' ')) > 300, false)
         OR coalesce(length(rtrim(difficulty_level, ' ')) > 25, false)
         OR coalesce(length(rtrim(keywords, ' ')) > 256, false) AS bad
  FROM (SELECT DISTINCT * FROM sessions)),
sessions_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, session_id) > 1 THEN 'conflicting'
              WHEN department_id NOT IN (SELECT department_id FROM departments_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM sessions_valid),
teacher_ratings_valid AS (
  SELECT *, user_id IS NULL
         OR teacher_id IS NULL
         OR rating IS NULL
         OR coalesce(rating NOT BETWEEN -32768 AND 32767, false) AS bad
  FROM (SELECT DISTINCT * FROM teacher_ratings)),
teacher_ratings_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, user_id, teacher_id) > 1 THEN 'conflicting'
              WHEN user_id NOT IN (SELECT user_id FROM people_class WHERE class = 'kept') THEN 'orphaned'
              WHEN teacher_id NOT IN (SELECT user_id FROM teachers_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM teacher_ratings_valid),
session_ratings_valid AS (
  SELECT *, session_id IS NULL
         OR user_id IS NULL
         OR rating IS NULL AS bad
  FROM (SELECT DISTINCT * FROM session_ratings)),
session_ratings_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, session_id, user_id) > 1 THEN 'conflicting'
              WHEN session_id NOT IN (SELECT session_id FROM sessions_class WHERE class = 'kept') THEN 'orphaned'
              WHEN user_id NOT IN (SELECT user_id FROM people_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM session_ratings_valid),
session_bookings_valid AS (
  SELECT *, session_id IS NULL
         OR room_id IS NULL
         OR start_time IS NULL
         OR end_time IS NULL AS bad
  FROM (SELECT DISTINCT * FROM session_bookings)),
session_bookings_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, session_id, room_id) > 1 THEN 'conflicting'
              WHEN session_id NOT IN (SELECT session_id FROM sessions_class WHERE class = 'kept') THEN 'orphaned'
              WHEN room_id NOT IN (SELECT room_id FROM rooms_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM session_bookings_valid),
grades_valid AS (
  SELECT *, user_id IS NULL
         OR session_id IS NULL
         OR grade IS NULL
         OR coalesce(grade NOT BETWEEN -32768 AND 32767, false) AS bad
  FROM (SELECT DISTINCT * FROM grades)),
grades_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, user_id, session_id) > 1 THEN 'conflicting'
              WHEN user_id NOT IN (SELECT user_id FROM people_class WHERE class = 'kept') THEN 'orphaned'
              WHEN session_id NOT IN (SELECT session_id FROM sessions_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM grades_valid),
room_signups_valid AS (
  SELECT *, user_id IS NULL
         OR room_id IS NULL
         OR datetime IS NULL AS bad
  FROM (SELECT DISTINCT * FROM room_signups)),
room_signups_class AS (
  SELECT *, CASE WHEN bad THEN 'invalid'
              WHEN count(*) OVER (PARTITION BY bad, user_id, room_id) > 1 THEN 'conflicting'
              WHEN user_id NOT IN (SELECT user_id FROM people_class WHERE class = 'kept') THEN 'orphaned'
              WHEN room_id NOT IN (SELECT room_id FROM rooms_class WHERE class = 'kept') THEN 'orphaned'
              ELSE 'kept' END AS class
  FROM room_signups_valid)
SELECT 'departments' AS table_name, (SELECT count(*) FROM departments)::BIGINT AS n_rows, ((SELECT count(*) FROM departments) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM departments_class
UNION ALL
SELECT 'people' AS table_name, (SELECT count(*) FROM people)::BIGINT AS n_rows, ((SELECT count(*) FROM people) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM people_class
UNION ALL
SELECT 'staff' AS table_name, (SELECT count(*) FROM staff)::BIGINT AS n_rows, ((SELECT count(*) FROM staff) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM staff_class
UNION ALL
SELECT 'teachers' AS table_name, (SELECT count(*) FROM teachers)::BIGINT AS n_rows, ((SELECT count(*) FROM teachers) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM teachers_class
UNION ALL
SELECT 'rooms' AS table_name, (SELECT count(*) FROM rooms)::BIGINT AS n_rows, ((SELECT count(*) FROM rooms) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM rooms_class
UNION ALL
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions)::BIGINT AS n_rows, ((SELECT count(*) FROM sessions) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM sessions_class
UNION ALL
SELECT 'teacher_ratings' AS table_name, (SELECT count(*) FROM teacher_ratings)::BIGINT AS n_rows, ((SELECT count(*) FROM teacher_ratings) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM teacher_ratings_class
UNION ALL
SELECT 'session_ratings' AS table_name, (SELECT count(*) FROM session_ratings)::BIGINT AS n_rows, ((SELECT count(*) FROM session_ratings) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM session_ratings_class
UNION ALL
SELECT 'session_bookings' AS table_name, (SELECT count(*) FROM session_bookings)::BIGINT AS n_rows, ((SELECT count(*) FROM session_bookings) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM session_bookings_class
UNION ALL
SELECT 'grades' AS table_name, (SELECT count(*) FROM grades)::BIGINT AS n_rows, ((SELECT count(*) FROM grades) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM grades_class
UNION ALL
SELECT 'room_signups' AS table_name, (SELECT count(*) FROM room_signups)::BIGINT AS n_rows, ((SELECT count(*) FROM room_signups) - count(*))::BIGINT AS n_repeated,
       count(*) FILTER (WHERE class = 'invalid')::BIGINT AS n_invalid, count(*) FILTER (WHERE class = 'conflicting')::BIGINT AS n_conflicting,
       count(*) FILTER (WHERE class = 'orphaned')::BIGINT AS n_orphaned, count(*) FILTER (WHERE class = 'kept')::BIGINT AS n_kept
FROM room_signups_class
