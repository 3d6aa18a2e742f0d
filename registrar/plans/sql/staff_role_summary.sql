SELECT role, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users FROM staff GROUP BY role
