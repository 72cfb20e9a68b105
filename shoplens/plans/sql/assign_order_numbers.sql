WITH bases AS (
  SELECT regexp_extract(order_number, '^ORD-([0-9]{4})-', 1)::INT AS yr,
         max(CASE WHEN regexp_full_match(regexp_extract(order_number, '[^-]*$'), '[0-9]+')
                  THEN TRY_CAST(regexp_extract(order_number, '[^-]*$') AS BIGINT) END) AS base
  FROM shop_orders
  WHERE regexp_matches(order_number, '^ORD-[0-9]{4}-')
  GROUP BY 1
), new AS (
  SELECT cart_id, year(checkout_requested_at)::INT AS yr,
         row_number() OVER (PARTITION BY year(checkout_requested_at) ORDER BY checkout_requested_at, cart_id) AS k
  FROM carts WHERE checkout_requested_at IS NOT NULL
)
SELECT n.cart_id,
       'ORD-' || n.yr || '-' || CASE WHEN length((coalesce(b.base, 0) + n.k)::VARCHAR) < 5
                                     THEN lpad((coalesce(b.base, 0) + n.k)::VARCHAR, 5, '0')
                                     ELSE (coalesce(b.base, 0) + n.k)::VARCHAR END AS order_number
FROM new n LEFT JOIN bases b USING (yr)
