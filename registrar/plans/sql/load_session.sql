-- session rows accepted from session_table.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_table.csv')),
p AS (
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
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'session_id,department_id,title,description,type,difficulty_level,keywords,start_time,end_time'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS session_id, TRY_CAST(f[2] AS INTEGER) AS department_id, CASE WHEN length(f[3]) > 50 THEN substr(f[3], 1, 50) ELSE f[3] END AS title, CASE WHEN length(f[4]) > 300 THEN substr(f[4], 1, 300) ELSE f[4] END AS description, CASE WHEN length(f[6]) > 25 THEN substr(f[6], 1, 25) ELSE f[6] END AS difficulty_level, CASE WHEN length(f[7]) > 256 THEN substr(f[7], 1, 256) ELSE f[7] END AS keywords, f[5] AS type, TRY_CAST(regexp_replace(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) AS start_time, TRY_CAST(regexp_replace(regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) AS end_time
FROM p WHERE reason IS NULL
