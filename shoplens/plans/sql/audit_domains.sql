WITH f AS (
  SELECT 'shop_orders' AS table_name, order_id::VARCHAR AS row_id, 'shop_orders.status' AS column_name, 'ENUM' AS rule, status AS value
  FROM shop_orders WHERE status NOT IN ('pending','confirmed','processing','shipped','delivered','cancelled','refunded','on_hold')
  UNION ALL SELECT 'payments', payment_id::VARCHAR, 'payments.gateway', 'ENUM', gateway FROM payments
  WHERE gateway NOT IN ('stripe','paypal','braintree','manual')
  UNION ALL SELECT 'payments', payment_id::VARCHAR, 'payments.method', 'ENUM', method FROM payments
  WHERE method NOT IN ('card','paypal','bank_transfer','wallet','cash')
  UNION ALL SELECT 'payments', payment_id::VARCHAR, 'payments.status', 'ENUM', status FROM payments
  WHERE status NOT IN ('pending','authorized','captured','failed','refunded','partial_refund')
  UNION ALL SELECT 'products', product_id::VARCHAR, 'products.tax_class', 'ENUM', tax_class FROM products
  WHERE tax_class NOT IN ('standard','reduced','zero','exempt')
  UNION ALL SELECT 'coupons', coupon_id::VARCHAR, 'coupons.discount_type', 'ENUM', discount_type FROM coupons
  WHERE discount_type NOT IN ('percentage','fixed','free_shipping')
  UNION ALL SELECT 'customers', customer_id::VARCHAR, 'customers.account.account_status', 'ENUM', account.account_status
  FROM customers WHERE account.account_status NOT IN ('active','suspended','unverified','locked')
  UNION ALL SELECT 'customers', a.address_id::VARCHAR, 'customers.addresses.address_type', 'ENUM', a.address_type
  FROM (SELECT unnest(addresses) AS a FROM customers) WHERE a.address_type NOT IN ('shipping','billing','both')
  UNION ALL SELECT 'customers', customer_id::VARCHAR, 'customers.first_name', 'LENGTH', first_name FROM customers WHERE length(first_name) > 100
  UNION ALL SELECT 'customers', customer_id::VARCHAR, 'customers.last_name', 'LENGTH', last_name FROM customers WHERE length(last_name) > 100
  UNION ALL SELECT 'customers', customer_id::VARCHAR, 'customers.email', 'LENGTH', email FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'products', product_id::VARCHAR, 'products.name', 'LENGTH', name FROM products WHERE length(name) > 255
  UNION ALL SELECT 'products', product_id::VARCHAR, 'products.sku', 'LENGTH', sku FROM products WHERE length(sku) > 100
  UNION ALL SELECT 'shop_orders', order_id::VARCHAR, 'shop_orders.order_number', 'LENGTH', order_number FROM shop_orders WHERE length(order_number) > 20
  UNION ALL SELECT 'order_status_history', history_id::VARCHAR, 'order_status_history.to_status', 'LENGTH', to_status FROM order_status_history WHERE length(to_status) > 50
  UNION ALL SELECT 'order_status_history', history_id::VARCHAR, 'order_status_history.from_status', 'LENGTH', from_status FROM order_status_history WHERE length(from_status) > 50
)
SELECT DISTINCT * FROM f
