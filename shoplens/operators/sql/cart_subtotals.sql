WITH items AS (SELECT c.cart_id, unnest(c.items) AS it FROM carts c),
s AS (
  SELECT i.cart_id, sum(i.it.quantity * i.it.unit_price) AS subtotal
  FROM items i JOIN products p ON p.product_id = i.it.product_id AND p.is_active
  GROUP BY i.cart_id
)
SELECT c.cart_id, s.subtotal::DECIMAL(20,2) AS subtotal FROM carts c LEFT JOIN s USING (cart_id)
