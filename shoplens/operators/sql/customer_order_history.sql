SELECT o.order_id, p.payment_id, o.order_number, o.created_at AS order_date, o.status, o.customer_id,
       c.first_name, c.last_name, c.email, o.subtotal, o.discount_amount, o.shipping_cost, o.tax_amount,
       o.order_total, o.coupon_code, o.shipping_method, o.tracking_number, o.carrier, o.shipped_at,
       o.delivered_at,
       (o.shipped_at::DATE - o.created_at::DATE)::INT AS days_to_ship,
       (o.delivered_at::DATE - o.shipped_at::DATE)::INT AS days_to_deliver,
       p.status AS payment_status, p.method AS payment_method, p.card_brand, p.card_last4
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN payments p ON p.order_id = o.order_id
