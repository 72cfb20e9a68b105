WITH kept AS (
  SELECT l.* FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
  WHERE o.status NOT IN ('cancelled', 'refunded')
), g AS (
  SELECT p.product_id, p.sku, p.name AS product_name, c.name AS category, p.price AS current_price,
         p.stock_level AS current_stock, coalesce(p.cost_price, 0) AS cost,
         count(DISTINCT k.order_id) AS orders_containing, sum(k.quantity) AS units, sum(k.line_total) AS revenue
  FROM kept k JOIN products p ON p.product_id = k.product_id JOIN categories c ON c.category_id = p.category_id
  GROUP BY ALL
), m AS (
  SELECT *, (revenue * 100)::HUGEINT AS rev_c, (units * cost * 100)::HUGEINT AS cogs_c FROM g
)
SELECT product_id, sku, product_name, category, current_price, orders_containing::BIGINT AS orders_containing,
       units::BIGINT AS units_sold, revenue::DECIMAL(20,2) AS gross_revenue,
       ((sign(rev_c) * ((2 * abs(rev_c) + units) // (2 * nullif(units, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS avg_sell_price,
       (cogs_c::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS total_cogs,
       ((rev_c - cogs_c)::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS gross_profit,
       ((sign(rev_c - cogs_c) * ((2000 * abs(rev_c - cogs_c) + abs(rev_c)) // (2 * nullif(abs(rev_c), 0))) * sign(rev_c))::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS margin_pct,
       current_stock,
       (rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank
FROM m
