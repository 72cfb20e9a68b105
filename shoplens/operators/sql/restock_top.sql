SELECT p.product_id, p.sku, p.name, p.stock_level, p.low_stock_threshold,
       (p.low_stock_threshold - p.stock_level)::INT AS units_needed,
       CASE WHEN p.stock_level = 0 THEN 'OUT_OF_STOCK' ELSE 'LOW_STOCK' END AS stock_status
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND p.stock_level <= p.low_stock_threshold
ORDER BY p.stock_level, p.product_id
LIMIT 10
