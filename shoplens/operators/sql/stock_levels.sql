-- margin_pct in tenths of a percent: (2000*a + b) // (2*b) on cents, sign restored.
WITH s AS (
  SELECT p.product_id, p.sku, p.name, c.name AS category, p.stock_level, p.low_stock_threshold, p.price, p.cost_price,
         ((p.price - coalesce(p.cost_price, 0)) * 100)::HUGEINT AS a, (p.price * 100)::HUGEINT AS b
  FROM products p JOIN categories c ON c.category_id = p.category_id
  WHERE p.is_active
)
SELECT product_id, sku, name, category, stock_level, low_stock_threshold,
       CASE WHEN stock_level = 0 THEN 'OUT_OF_STOCK'
            WHEN stock_level <= low_stock_threshold THEN 'LOW_STOCK'
            ELSE 'IN_STOCK' END AS stock_status,
       price, cost_price,
       ((sign(a) * ((2000 * abs(a) + b) // (2 * nullif(b, 0))))::DECIMAL(38,0) * 0.1)::DECIMAL(10,1) AS margin_pct
FROM s
ORDER BY stock_level, product_id
