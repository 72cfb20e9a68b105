WITH g AS (
  SELECT c.customer_id, c.first_name, c.last_name, count(o.order_id) AS n_orders,
         coalesce(sum(o.order_total), 0) AS ltv
  FROM customers c
  LEFT JOIN shop_orders o ON o.customer_id = c.customer_id AND o.status <> 'cancelled'
  GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY ltv DESC, customer_id))::INT AS position, customer_id,
       first_name || ' ' || last_name AS name, ltv::DECIMAL(20,2) AS lifetime_value,
       CASE WHEN ltv > 5000 AND n_orders >= 5 THEN 'VIP'
            WHEN ltv > 1000 AND n_orders >= 2 THEN 'Regular'
            WHEN n_orders = 1 THEN 'New'
            ELSE 'Occasional' END AS tier
FROM g
ORDER BY ltv DESC, customer_id
LIMIT 10
