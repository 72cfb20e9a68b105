WITH pl AS (
  SELECT p.product_id, p.stock_level AS stock, coalesce(sum(l.quantity), 0) AS units
  FROM products p
  JOIN categories c ON c.category_id = p.category_id
  LEFT JOIN order_lines l ON l.product_id = p.product_id
  WHERE p.is_active
  GROUP BY ALL
), s AS (
  SELECT product_id,
         CASE WHEN stock + units <= 0 THEN 0.0
              ELSE least(stock::DOUBLE / (stock + units)::DOUBLE * 100.0, 100.0) END AS stock_pct
  FROM pl
)
SELECT product_id, stock_pct,
       CASE WHEN stock_pct < 20 THEN 'red' WHEN stock_pct < 50 THEN 'amber' ELSE 'green' END AS band
FROM s
