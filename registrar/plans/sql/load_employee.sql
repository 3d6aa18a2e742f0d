-- Employee rows accepted from employees.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/employees.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 20 THEN 'phone_number'
         WHEN NOT length(rtrim(f[3], ' ')) <= 255 THEN 'title'
         WHEN NOT length(rtrim(f[4], ' ')) <= 1 THEN 'role' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'user_id,phone_number,title,role'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS user_id, CASE WHEN length(f[2]) > 20 THEN substr(f[2], 1, 20) ELSE f[2] END AS phone_number, CASE WHEN length(f[3]) > 255 THEN substr(f[3], 1, 255) ELSE f[3] END AS title, CASE WHEN length(f[4]) > 1 THEN substr(f[4], 1, 1) ELSE f[4] END AS role
FROM p WHERE reason IS NULL
