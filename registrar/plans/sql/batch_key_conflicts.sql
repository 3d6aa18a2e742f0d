-- batch keys repeated in the batch or present in the target
WITH p0_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/school_table.csv')),
p0 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'school_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 256 THEN 'location'
         WHEN NOT length(rtrim(f[3], ' ')) <= 50 THEN 'name' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p0_lines
        WHERE clean <> '' AND clean <> 'school_id,location,name')),
p1_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/department.csv')),
p1 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'department_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 50 THEN 'name'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'user_id' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p1_lines
        WHERE clean <> '' AND clean <> 'department_id,name,user_id')),
p2_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/users.csv')),
p2 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 9 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 100 THEN 'first_name'
         WHEN NOT length(rtrim(f[3], ' ')) <= 100 THEN 'last_name'
         WHEN NOT length(rtrim(f[4], ' ')) <= 256 THEN 'email'
         WHEN NOT length(rtrim(f[5], ' ')) <= 1 THEN 'gender'
         WHEN NOT length(rtrim(f[6], ' ')) <= 300 THEN 'biography'
         WHEN NOT length(rtrim(f[7], ' ')) <= 300 THEN 'password'
         WHEN NOT (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL) THEN 'department_id' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p2_lines
        WHERE clean <> '' AND clean <> 'user_id,first_name,last_name,email,gender,biography,password,department_id,is_employee')),
p3_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/teacher.csv')),
p3 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 256 THEN 'credentials' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p3_lines
        WHERE clean <> '' AND clean <> 'user_id,credentials')),
p4_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/room_table.csv')),
p4 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'room_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'school_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'floor'
         WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'door_number'
         WHEN NOT length(rtrim(f[5], ' ')) <= 30 THEN 'type' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p4_lines
        WHERE clean <> '' AND clean <> 'room_id,school_id,floor,door_number,type')),
p5_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_table.csv')),
p5 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 9 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'department_id'
         WHEN NOT length(rtrim(f[3], ' ')) <= 50 THEN 'title'
         WHEN NOT length(rtrim(f[4], ' ')) <= 300 THEN 'description'
         WHEN NOT length(rtrim(f[6], ' ')) <= 25 THEN 'difficulty_level'
         WHEN NOT length(rtrim(f[7], ' ')) <= 256 THEN 'keywords'
         WHEN NOT (regexp_full_match(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'start_time'
         WHEN NOT (regexp_full_match(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'end_time' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p5_lines
        WHERE clean <> '' AND clean <> 'session_id,department_id,title,description,type,difficulty_level,keywords,start_time,end_time')),
p6_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/teacher_rating.csv')),
p6 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'teacher_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'rating' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p6_lines
        WHERE clean <> '' AND clean <> 'user_id,teacher_id,rating')),
p7_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_rating.csv')),
p7 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'rating' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p7_lines
        WHERE clean <> '' AND clean <> 'session_id,user_id,rating')),
p8_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_registration.csv')),
p8 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'room_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'start_time'
         WHEN NOT (regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'end_time' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p8_lines
        WHERE clean <> '' AND clean <> 'room_id,session_id,start_time,end_time')),
p9_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/student_grades.csv')),
p9 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'grade' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p9_lines
        WHERE clean <> '' AND clean <> 'user_id,session_id,grade')),
p10_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/student_registration.csv')),
p10 AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'room_id'
         WHEN NOT (regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'datetime' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p10_lines
        WHERE clean <> '' AND clean <> 'user_id,room_id,datetime'))
SELECT 'school' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, false AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p0 WHERE reason IS NULL GROUP BY 1) b WHERE b.n > 1
UNION ALL
SELECT 'Department' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p1 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [department_id::BIGINT] AS kv FROM departments WHERE department_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'users' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p2 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [user_id::BIGINT] AS kv FROM people WHERE user_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'teacher' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p3 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [user_id::BIGINT] AS kv FROM teachers WHERE user_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'room' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p4 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [room_id::BIGINT] AS kv FROM rooms WHERE room_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'session' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p5 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [session_id::BIGINT] AS kv FROM sessions WHERE session_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'teacher_rating' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT), TRY_CAST(f[2] AS BIGINT)] AS kv, count(*) AS n FROM p6 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [user_id::BIGINT, teacher_id::BIGINT] AS kv FROM teacher_ratings WHERE user_id IS NOT NULL AND teacher_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'session_rating' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT), TRY_CAST(f[2] AS BIGINT)] AS kv, count(*) AS n FROM p7 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [session_id::BIGINT, user_id::BIGINT] AS kv FROM session_ratings WHERE session_id IS NOT NULL AND user_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'session_registration' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[2] AS BIGINT), TRY_CAST(f[1] AS BIGINT)] AS kv, count(*) AS n FROM p8 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [session_id::BIGINT, room_id::BIGINT] AS kv FROM session_bookings WHERE session_id IS NOT NULL AND room_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'student_grades' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT), TRY_CAST(f[2] AS BIGINT)] AS kv, count(*) AS n FROM p9 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [user_id::BIGINT, session_id::BIGINT] AS kv FROM grades WHERE user_id IS NOT NULL AND session_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
UNION ALL
SELECT 'student_registration' AS table_name, b.kv AS key_values, b.n::BIGINT AS n_rows, t.kv IS NOT NULL AS in_target
FROM (SELECT [TRY_CAST(f[1] AS BIGINT), TRY_CAST(f[2] AS BIGINT)] AS kv, count(*) AS n FROM p10 WHERE reason IS NULL GROUP BY 1) b LEFT JOIN (SELECT DISTINCT [user_id::BIGINT, room_id::BIGINT] AS kv FROM room_signups WHERE user_id IS NOT NULL AND room_id IS NOT NULL) t ON t.kv = b.kv WHERE b.n > 1 OR t.kv IS NOT NULL
