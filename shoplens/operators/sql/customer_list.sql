WITH g AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email,
         count(o.order_id) AS n_orders, coalesce(sum(o.order_total), 0) AS ltv,
         sum((o.order_total * 100)::HUGEINT) AS cents, max(o.created_at) AS last_order
  FROM customers c
  LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status <> 'cancelled'
  GROUP BY ALL
)
SELECT customer_id, first_name || ' ' || last_name AS name, email,
       n_orders::BIGINT AS total_orders,
       ltv::DECIMAL(20,2) AS lifetime_value,
       coalesce((sign(cents) * ((2 * abs(cents) + n_orders) // (2 * nullif(n_orders, 0))))::DECIMAL(38,0) * 0.01, 0)::DECIMAL(14,2) AS avg_order_value,
       last_order AS last_order_date,
       CASE WHEN ltv > 5000 AND n_orders >= 5 THEN 'VIP'
            WHEN ltv > 1000 AND n_orders >= 2 THEN 'Regular'
            WHEN n_orders = 1 THEN 'New'
            ELSE 'Occasional' END AS tier
FROM g
ORDER BY ltv DESC, customer_id
LIMIT 50
