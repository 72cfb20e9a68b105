WITH kept AS (
  SELECT l.* FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status NOT IN ('cancelled', 'refunded')
), total AS (SELECT (sum(line_total) * 100)::HUGEINT AS all_c FROM kept),
g AS (
  SELECT c.category_id, c.name AS category, count(DISTINCT k.product_id) AS product_count,
         count(DISTINCT k.order_id) AS order_count, sum(k.quantity) AS units, sum(k.line_total) AS revenue,
         sum((k.unit_price * 100)::HUGEINT) AS price_c, count(k.unit_price) AS price_n
  FROM kept k JOIN products p ON p.product_id = k.product_id JOIN categories c ON c.category_id = p.category_id
  GROUP BY ALL
)
SELECT category_id, category, product_count::BIGINT AS product_count, order_count::BIGINT AS order_count,
       units::BIGINT AS units_sold, revenue::DECIMAL(20,2) AS gross_revenue,
       ((sign((revenue * 100)::HUGEINT) * ((2000 * abs((revenue * 100)::HUGEINT) + all_c) // (2 * nullif(all_c, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS revenue_share_pct,
       ((sign(price_c) * ((2 * abs(price_c) + price_n) // (2 * nullif(price_n, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_unit_price
FROM g, total
