WITH v AS (SELECT v.variant_id AS variant_id, v.stock_level AS stock FROM (SELECT unnest(variants) AS v FROM products)),
items AS (SELECT c.cart_id, unnest(c.items) AS it FROM carts c WHERE c.checkout_requested_at IS NOT NULL),
bad AS (
  SELECT DISTINCT i.cart_id FROM items i
  JOIN products p ON p.product_id = i.it.product_id
  LEFT JOIN v ON v.variant_id = i.it.variant_id
  WHERE i.it.quantity > coalesce(v.stock, p.stock_level)
)
SELECT c.cart_id,
       CASE WHEN len(c.items) = 0 THEN 'EMPTY_CART'
            WHEN c.cart_id IN (SELECT cart_id FROM bad) THEN 'STOCK_ERROR'
            ELSE 'VALID' END AS status
FROM carts c WHERE c.checkout_requested_at IS NOT NULL
