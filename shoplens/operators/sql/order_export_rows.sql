SELECT o.order_number,
       c.first_name || ' ' || c.last_name AS customer,
       c.email,
       strftime(o.created_at, '%Y-%m-%d') AS order_date,
       count(*)::BIGINT AS items,
       o.subtotal, o.discount_amount AS discount, o.shipping_cost AS shipping, o.tax_amount AS tax,
       o.order_total AS total,
       coalesce(max(p.method), '') AS payment_method,
       o.status,
       coalesce(o.tracking_number, '') AS tracking
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN payments p ON p.order_id = o.order_id
GROUP BY o.order_id, o.order_number, c.first_name, c.last_name, c.email, o.created_at, o.subtotal,
         o.discount_amount, o.shipping_cost, o.tax_amount, o.order_total, o.status, o.tracking_number
ORDER BY o.created_at DESC, o.order_id DESC
