WITH g AS (
  SELECT coupon_code, count(*) AS n, count(DISTINCT customer_id) AS customers, sum(subtotal) AS subtotal,
         sum(discount_amount) AS discount, sum(order_total) AS revenue,
         sum((discount_amount * 100)::HUGEINT) AS d_c, count(discount_amount) AS d_n
  FROM shop_orders
  WHERE status <> 'cancelled' AND coupon_code IS NOT NULL AND coupon_code <> ''
  GROUP BY coupon_code
)
SELECT g.coupon_code, c.discount_type, n::BIGINT AS orders, customers::BIGINT AS customers,
       subtotal::DECIMAL(20,2) AS subtotal, discount::DECIMAL(20,2) AS discount, revenue::DECIMAL(20,2) AS revenue,
       ((sign(d_c) * ((2 * abs(d_c) + d_n) // (2 * nullif(d_n, 0))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_discount
FROM g LEFT JOIN coupons c ON c.code = g.coupon_code
