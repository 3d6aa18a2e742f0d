-- every rejected raw line with its reason
WITH l AS (
  SELECT file, line_no, value, regexp_extract(file, '[^/]*$') AS kind, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines),
o AS (
  SELECT file, line_no, value,
         clean = 'school_id,location,name' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'school_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[2], ' ')) <= 256 THEN 'location'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[3], ' ')) <= 50 THEN 'name' END AS parse_reason
  FROM l WHERE kind = 'school_table.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'department_id,name,user_id' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'department_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[2], ' ')) <= 50 THEN 'name'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[3] AS INTEGER) IS NOT NULL) THEN 'user_id' END AS parse_reason
  FROM l WHERE kind = 'department.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,first_name,last_name,email,gender,biography,password,department_id,is_employee' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 9 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[2], ' ')) <= 100 THEN 'first_name'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[3], ' ')) <= 100 THEN 'last_name'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[4], ' ')) <= 256 THEN 'email'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[5], ' ')) <= 1 THEN 'gender'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[6], ' ')) <= 300 THEN 'biography'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[7], ' ')) <= 300 THEN 'password'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[8], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[8] AS INTEGER) IS NOT NULL) THEN 'department_id' END AS parse_reason
  FROM l WHERE kind = 'users.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,phone_number,title,role' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[2], ' ')) <= 20 THEN 'phone_number'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[3], ' ')) <= 255 THEN 'title'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[4], ' ')) <= 1 THEN 'role' END AS parse_reason
  FROM l WHERE kind = 'employees.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,credentials' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 2 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[2], ' ')) <= 256 THEN 'credentials' END AS parse_reason
  FROM l WHERE kind = 'teacher.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'room_id,school_id,floor,door_number,type' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 5 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'room_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'school_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'floor'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[4], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[4] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'door_number'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[5], ' ')) <= 30 THEN 'type' END AS parse_reason
  FROM l WHERE kind = 'room_table.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'session_id,department_id,title,description,type,difficulty_level,keywords,start_time,end_time' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 9 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'department_id'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[3], ' ')) <= 50 THEN 'title'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[4], ' ')) <= 300 THEN 'description'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[6], ' ')) <= 25 THEN 'difficulty_level'
         WHEN NOT length(rtrim(string_split(regexp_replace(clean, ',+$', ''), ',')[7], ' ')) <= 256 THEN 'keywords'
         WHEN NOT (regexp_full_match(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'start_time'
         WHEN NOT (regexp_full_match(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'end_time' END AS parse_reason
  FROM l WHERE kind = 'session_table.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,teacher_id,rating' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'teacher_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'rating' END AS parse_reason
  FROM l WHERE kind = 'teacher_rating.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'session_id,user_id,rating' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[3] AS INTEGER) IS NOT NULL) THEN 'rating' END AS parse_reason
  FROM l WHERE kind = 'session_rating.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'room_id,session_id,start_time,end_time' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'room_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'start_time'
         WHEN NOT (regexp_full_match(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'end_time' END AS parse_reason
  FROM l WHERE kind = 'session_registration.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,session_id,grade' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'grade' END AS parse_reason
  FROM l WHERE kind = 'student_grades.csv'
  UNION ALL SELECT file, line_no, value,
         clean = 'user_id,room_id,datetime' AS is_header,
         CASE WHEN len(string_split(regexp_replace(clean, ',+$', ''), ',')) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[1], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(string_split(regexp_replace(clean, ',+$', ''), ',')[2], '[+-]?[0-9]+') AND TRY_CAST(string_split(regexp_replace(clean, ',+$', ''), ',')[2] AS INTEGER) IS NOT NULL) THEN 'room_id'
         WHEN NOT (regexp_full_match(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(string_split(regexp_replace(clean, ',+$', ''), ',')[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'datetime' END AS parse_reason
  FROM l WHERE kind = 'student_registration.csv'
  UNION ALL SELECT file, line_no, value, false, 'unknown_file' FROM l WHERE kind NOT IN ('school_table.csv', 'department.csv', 'users.csv', 'employees.csv', 'teacher.csv', 'room_table.csv', 'session_table.csv', 'teacher_rating.csv', 'session_rating.csv', 'session_registration.csv', 'student_grades.csv', 'student_registration.csv')),
r AS (
  SELECT o.*, l.clean,
         CASE WHEN NOT is_header AND l.clean <> '' THEN parse_reason END AS reason
  FROM o JOIN l USING (file, line_no, value))
SELECT DISTINCT file, line_no, value, reason FROM r WHERE reason IS NOT NULL
