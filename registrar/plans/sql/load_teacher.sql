-- teacher rows accepted from teacher.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/teacher.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 256 THEN 'credentials' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'user_id,credentials'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS user_id, CASE WHEN length(f[2]) > 256 THEN substr(f[2], 1, 256) ELSE f[2] END AS credentials
FROM p WHERE reason IS NULL
