SELECT l.product_id, l.variant_id, sum(l.quantity)::BIGINT AS restored_units
FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'cancelled')
GROUP BY l.product_id, l.variant_id
