WITH v AS (SELECT v.variant_id AS k FROM (SELECT unnest(variants) AS v FROM products)),
a AS (SELECT a.address_id AS k FROM (SELECT unnest(addresses) AS a FROM customers)),
it AS (SELECT it.* FROM (SELECT unnest(items) AS it FROM carts)),
f AS (
  SELECT 'categories.parent_id' AS link, category_id::VARCHAR AS row_id, parent_id::VARCHAR AS value FROM categories
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'products.category_id', product_id::VARCHAR, category_id::VARCHAR FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'shop_orders.customer_id', order_id::VARCHAR, customer_id::VARCHAR FROM shop_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'carts.customer_id', cart_id, customer_id::VARCHAR FROM carts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'order_lines.order_id', order_item_id::VARCHAR, order_id::VARCHAR FROM order_lines
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'payments.order_id', payment_id::VARCHAR, order_id::VARCHAR FROM payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'order_status_history.order_id', history_id::VARCHAR, order_id::VARCHAR FROM order_status_history
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'stock_movements.order_id', movement_id::VARCHAR, order_id::VARCHAR FROM stock_movements
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT 'order_lines.product_id', order_item_id::VARCHAR, product_id::VARCHAR FROM order_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'stock_movements.product_id', movement_id::VARCHAR, product_id::VARCHAR FROM stock_movements
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'cart_changes.product_id', change_id::VARCHAR, product_id::VARCHAR FROM cart_changes
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'carts.items.product_id', cart_item_id::VARCHAR, product_id::VARCHAR FROM it
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'order_lines.variant_id', order_item_id::VARCHAR, variant_id::VARCHAR FROM order_lines
  WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT k FROM v)
  UNION ALL SELECT 'stock_movements.variant_id', movement_id::VARCHAR, variant_id::VARCHAR FROM stock_movements
  WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT k FROM v)
  UNION ALL SELECT 'cart_changes.variant_id', change_id::VARCHAR, variant_id::VARCHAR FROM cart_changes
  WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT k FROM v)
  UNION ALL SELECT 'carts.items.variant_id', cart_item_id::VARCHAR, variant_id::VARCHAR FROM it
  WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT k FROM v)
  UNION ALL SELECT 'carts.shipping_address_id', cart_id, shipping_address_id::VARCHAR FROM carts
  WHERE shipping_address_id IS NOT NULL AND shipping_address_id NOT IN (SELECT k FROM a)
  UNION ALL SELECT 'carts.billing_address_id', cart_id, billing_address_id::VARCHAR FROM carts
  WHERE billing_address_id IS NOT NULL AND billing_address_id NOT IN (SELECT k FROM a)
  UNION ALL SELECT 'cart_changes.cart_id', change_id::VARCHAR, cart_id FROM cart_changes
  WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM carts)
)
SELECT DISTINCT * FROM f
