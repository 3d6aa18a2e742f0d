-- users rows accepted from users.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/users.csv')),
p AS (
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
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'user_id,first_name,last_name,email,gender,biography,password,department_id,is_employee'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS user_id, CASE WHEN length(f[2]) > 100 THEN substr(f[2], 1, 100) ELSE f[2] END AS first_name, CASE WHEN length(f[3]) > 100 THEN substr(f[3], 1, 100) ELSE f[3] END AS last_name, CASE WHEN length(f[4]) > 256 THEN substr(f[4], 1, 256) ELSE f[4] END AS email, CASE WHEN length(f[5]) > 1 THEN substr(f[5], 1, 1) ELSE f[5] END AS gender, CASE WHEN length(f[6]) > 300 THEN substr(f[6], 1, 300) ELSE f[6] END AS biography, CASE WHEN length(f[7]) > 300 THEN substr(f[7], 1, 300) ELSE f[7] END AS password, TRY_CAST(f[8] AS INTEGER) AS department_id, lower(f[9]) = 'true' AS is_employee
FROM p WHERE reason IS NULL
