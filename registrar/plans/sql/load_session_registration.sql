-- session_registration rows accepted from session_registration.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_registration.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'room_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'start_time'
         WHEN NOT (regexp_full_match(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]+)?') AND TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) IS NOT NULL) THEN 'end_time' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'room_id,session_id,start_time,end_time'))
SELECT file, line_no, TRY_CAST(f[2] AS INTEGER) AS session_id, TRY_CAST(f[1] AS INTEGER) AS room_id, TRY_CAST(regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) AS start_time, TRY_CAST(regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '([.][0-9]{6})[0-9]+$', '\1') AS TIMESTAMP) AS end_time
FROM p WHERE reason IS NULL
