WITH items AS (SELECT c.cart_id, unnest(c.items) AS it FROM carts c),
subs AS (
  SELECT i.cart_id, sum(i.it.quantity * i.it.unit_price) AS subtotal
  FROM items i JOIN products p ON p.product_id = i.it.product_id AND p.is_active
  GROUP BY i.cart_id
),
req AS (
  SELECT c.cart_id, c.coupon_code, c.shipping_method, coalesce(s.subtotal, 0)::DECIMAL(20,2) AS subtotal,
         k.code AS matched, k.discount_type, k.discount_value, k.min_order_amount, k.max_discount_cap,
         k.usage_limit, k.usage_count, k.is_active, k.valid_from, k.valid_until
  FROM carts c LEFT JOIN subs s USING (cart_id) LEFT JOIN coupons k ON k.code = c.coupon_code
  WHERE c.checkout_requested_at IS NOT NULL
),
st AS (
  SELECT *,
         CASE WHEN coupon_code IS NULL OR coupon_code = '' THEN NULL
              WHEN matched IS NULL OR NOT is_active OR valid_from > TIMESTAMP '2026-01-01 00:00:00'
                   OR valid_until < TIMESTAMP '2026-01-01 00:00:00'
                   OR (usage_limit IS NOT NULL AND usage_count >= usage_limit) THEN 'INVALID_COUPON'
              WHEN min_order_amount IS NOT NULL AND subtotal < min_order_amount THEN 'COUPON_MIN_NOT_MET'
              ELSE 'VALID' END AS coupon_status
  FROM req
),
d AS (
  SELECT *,
         CASE WHEN coupon_status = 'VALID' THEN
           (CASE WHEN max_discount_cap IS NOT NULL THEN least(raw, max_discount_cap) ELSE raw END)
           ELSE 0 END::DECIMAL(24,4) AS discount,
         coalesce(coupon_status = 'VALID' AND discount_type = 'free_shipping', false) AS free_shipping
  FROM (SELECT *, CASE WHEN discount_type = 'percentage' THEN subtotal * discount_value / 100
                       WHEN discount_type = 'fixed' THEN discount_value ELSE 0 END::DECIMAL(24,4) AS raw FROM st)
),
priced AS (
  SELECT *, (subtotal - discount)::DECIMAL(24,4) AS net, round(discount, 2)::DECIMAL(20,2) AS discount_amount,
         CASE WHEN free_shipping THEN 0.00
              WHEN subtotal - discount >= 75.00 THEN 0.00
              WHEN lower(shipping_method) = 'express' THEN 14.99
              WHEN lower(shipping_method) = 'overnight' THEN 29.99
              ELSE 5.99 END::DECIMAL(10,2) AS shipping_cost
  FROM d
)
SELECT cart_id, subtotal, discount_amount, shipping_cost,
       round((subtotal - discount_amount) * 0.0875, 2)::DECIMAL(20,2) AS tax_amount,
       (subtotal - discount_amount + shipping_cost + round((subtotal - discount_amount) * 0.0875, 2))::DECIMAL(20,2) AS order_total
FROM priced
