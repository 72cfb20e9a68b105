SELECT c.name AS category, sum(l.line_total)::DECIMAL(20,2) AS revenue
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
JOIN shop_orders o ON o.order_id = l.order_id
WHERE o.status <> 'cancelled'
GROUP BY c.name
