SELECT o.order_id, o.order_number, o.status, o.created_at, c.first_name, c.last_name, c.email,
       l.order_item_id, l.product_name, l.sku, l.quantity, l.unit_price, l.line_total,
       p.slug AS product_slug, p.stock_level AS current_stock, cat.name AS category
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN categories cat ON cat.category_id = p.category_id
