-- Every line paired with every payment of its order (or one null payment), one row per order.
SELECT o.order_id, o.order_number,
       c.first_name || ' ' || c.last_name AS customer_name,
       strftime(o.created_at, '%Y-%m-%d') AS order_date,
       count(*)::BIGINT AS item_count,
       o.order_total, max(p.method) AS payment_method, o.status
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN payments p ON p.order_id = o.order_id
GROUP BY o.order_id, o.order_number, c.first_name, c.last_name, o.created_at, o.order_total, o.status
ORDER BY o.created_at DESC, o.order_id DESC
LIMIT 100
