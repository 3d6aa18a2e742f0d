SELECT user_id::BIGINT AS user_id, session_id::BIGINT AS session_id, grade::INT AS grade,
       rank() OVER (PARTITION BY session_id ORDER BY grade DESC)::BIGINT AS rank,
       dense_rank() OVER (PARTITION BY session_id ORDER BY grade DESC)::BIGINT AS dense_rank
FROM grades WHERE grade IS NOT NULL
