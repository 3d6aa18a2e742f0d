-- Department rows accepted from department.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/department.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'department_id'
         WHEN NOT length(rtrim(f[2], ' ')) <= 50 THEN 'name'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'user_id' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'department_id,name,user_id'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS department_id, CASE WHEN length(f[2]) > 50 THEN substr(f[2], 1, 50) ELSE f[2] END AS name, TRY_CAST(f[3] AS INTEGER) AS user_id
FROM p WHERE reason IS NULL
