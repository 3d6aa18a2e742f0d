WITH words AS (
  SELECT session_id, unnest(regexp_split_to_array(lower(keywords), '\s+')) AS keyword
  FROM sessions WHERE keywords IS NOT NULL)
SELECT keyword, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM words WHERE keyword <> '' GROUP BY keyword
