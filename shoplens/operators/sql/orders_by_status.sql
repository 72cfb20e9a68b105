SELECT status, count(*)::BIGINT AS count FROM shop_orders GROUP BY status
