WITH v AS (
  SELECT cart_id, sum(it.quantity * it.unit_price) AS cart_value
  FROM (SELECT cart_id, unnest(items) AS it FROM carts) GROUP BY cart_id
)
SELECT c.cart_id, c.customer_id, cu.email, cu.first_name, len(c.items)::BIGINT AS items,
       v.cart_value::DECIMAL(20,2) AS cart_value, c.created_at, c.updated_at,
       (epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(c.updated_at))::BIGINT // 3600 AS hours_idle
FROM carts c
LEFT JOIN customers cu ON cu.customer_id = c.customer_id
LEFT JOIN v ON v.cart_id = c.cart_id
WHERE len(c.items) > 0 AND c.updated_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 1 HOUR
