-- room rows accepted from room_table.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/room_table.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'room_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'school_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'floor'
         WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) BETWEEN -32768 AND 32767) THEN 'door_number'
         WHEN NOT length(rtrim(f[5], ' ')) <= 30 THEN 'type' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'room_id,school_id,floor,door_number,type'))
SELECT file, line_no, TRY_CAST(f[1] AS SMALLINT) AS room_id, TRY_CAST(f[2] AS SMALLINT) AS school_id, TRY_CAST(f[3] AS SMALLINT) AS floor, TRY_CAST(f[4] AS SMALLINT) AS door_number, CASE WHEN length(f[5]) > 30 THEN substr(f[5], 1, 30) ELSE f[5] END AS type
FROM p WHERE reason IS NULL
