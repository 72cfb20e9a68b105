SELECT method, count(*)::BIGINT AS count FROM payments GROUP BY method
