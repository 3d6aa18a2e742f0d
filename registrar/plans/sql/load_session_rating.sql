-- session_rating rows accepted from session_rating.csv lines
WITH p_lines AS (
  SELECT file, line_no, value, CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS clean
  FROM source_lines WHERE suffix(file, '/session_rating.csv')),
p AS (
  SELECT file, line_no, value, f,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL) THEN 'session_id'
         WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN 'rating' END AS reason
  FROM (SELECT *, string_split(regexp_replace(clean, ',+$', ''), ',') AS f FROM p_lines
        WHERE clean <> '' AND clean <> 'session_id,user_id,rating'))
SELECT file, line_no, TRY_CAST(f[1] AS INTEGER) AS session_id, TRY_CAST(f[2] AS INTEGER) AS user_id, TRY_CAST(f[3] AS INTEGER) AS rating
FROM p WHERE reason IS NULL
