SELECT o.order_id, o.order_number, o.created_at, c.first_name, c.last_name, o.order_total, o.status,
       (epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(o.created_at))::BIGINT // 3600 AS hours_waiting
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
WHERE o.status IN ('confirmed', 'processing')
  AND o.created_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR
