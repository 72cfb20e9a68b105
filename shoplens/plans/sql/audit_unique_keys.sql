WITH k AS (
  SELECT 'categories.category_id' AS key_name, category_id::VARCHAR AS v FROM categories
  UNION ALL SELECT 'products.product_id', product_id::VARCHAR FROM products
  UNION ALL SELECT 'coupons.coupon_id', coupon_id::VARCHAR FROM coupons
  UNION ALL SELECT 'customers.customer_id', customer_id::VARCHAR FROM customers
  UNION ALL SELECT 'shop_orders.order_id', order_id::VARCHAR FROM shop_orders
  UNION ALL SELECT 'order_lines.order_item_id', order_item_id::VARCHAR FROM order_lines
  UNION ALL SELECT 'payments.payment_id', payment_id::VARCHAR FROM payments
  UNION ALL SELECT 'order_status_history.history_id', history_id::VARCHAR FROM order_status_history
  UNION ALL SELECT 'stock_movements.movement_id', movement_id::VARCHAR FROM stock_movements
  UNION ALL SELECT 'login_attempts.attempt_id', attempt_id::VARCHAR FROM login_attempts
  UNION ALL SELECT 'carts.cart_id', cart_id FROM carts
  UNION ALL SELECT 'cart_changes.change_id', change_id::VARCHAR FROM cart_changes
  UNION ALL SELECT 'categories.slug', slug FROM categories
  UNION ALL SELECT 'products.sku', sku FROM products
  UNION ALL SELECT 'products.slug', slug FROM products
  UNION ALL SELECT 'products.variants.variant_id', v.variant_id::VARCHAR FROM (SELECT unnest(variants) AS v FROM products)
  UNION ALL SELECT 'products.variants.sku', v.sku FROM (SELECT unnest(variants) AS v FROM products)
  UNION ALL SELECT 'coupons.code', code FROM coupons
  UNION ALL SELECT 'customers.account_id', account_id::VARCHAR FROM customers
  UNION ALL SELECT 'customers.account.email', account.email FROM customers
  UNION ALL SELECT 'customers.addresses.address_id', a.address_id::VARCHAR FROM (SELECT unnest(addresses) AS a FROM customers)
  UNION ALL SELECT 'shop_orders.order_number', order_number FROM shop_orders
  UNION ALL SELECT 'carts.items.cart_item_id', it.cart_item_id::VARCHAR FROM (SELECT unnest(items) AS it FROM carts)
  UNION ALL SELECT 'carts.items(cart_id,product_id,variant_id)',
                   cart_id || '|' || it.product_id::VARCHAR || '|' || it.variant_id::VARCHAR
            FROM (SELECT cart_id, unnest(items) AS it FROM carts)
)
SELECT key_name, v AS key_value, count(*)::BIGINT AS occurrences FROM k WHERE v IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
