SELECT CASE WHEN p.stock_level = 0 THEN 'out_of_stock' ELSE 'low_stock' END AS alert_type, count(*)::BIGINT AS count
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.is_active AND p.stock_level <= p.low_stock_threshold
GROUP BY 1
