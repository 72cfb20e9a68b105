WITH accounts AS (SELECT customer_id AS id, account AS a FROM customers WHERE account IS NOT NULL),
addresses AS (SELECT unnest(addresses) AS a FROM customers), variants AS (SELECT unnest(variants) AS v FROM products),
items AS (SELECT unnest(items) AS i FROM carts),
checked AS (
  SELECT 'customers' AS t, customer_id::VARCHAR AS id, unnest(['first_name', 'last_name', 'email', 'loyalty_points', 'preferred_currency', 'marketing_opt_in']) AS c,
    unnest([first_name IS NULL, last_name IS NULL, email IS NULL, loyalty_points IS NULL, preferred_currency IS NULL, marketing_opt_in IS NULL]) AS missing
  FROM customers
  UNION ALL SELECT 'customers', id::VARCHAR, unnest(['account.email', 'account.account_status', 'account.email_verified', 'account.failed_login_count']),
    unnest([a.email IS NULL, a.account_status IS NULL, a.email_verified IS NULL, a.failed_login_count IS NULL]) FROM accounts
  UNION ALL SELECT 'customers', a.address_id::VARCHAR, unnest(['addresses.address_type', 'addresses.full_name', 'addresses.line1', 'addresses.city', 'addresses.postal_code', 'addresses.country_code', 'addresses.is_default']),
    unnest([a.address_type IS NULL, a.full_name IS NULL, a.line1 IS NULL, a.city IS NULL, a.postal_code IS NULL, a.country_code IS NULL, a.is_default IS NULL]) FROM addresses
  UNION ALL SELECT 'products', product_id::VARCHAR, unnest(['category_id', 'sku', 'name', 'slug', 'price', 'stock_level', 'tax_class']),
    unnest([category_id IS NULL, sku IS NULL, name IS NULL, slug IS NULL, price IS NULL, stock_level IS NULL, tax_class IS NULL]) FROM products
  UNION ALL SELECT 'products', v.variant_id::VARCHAR, unnest(['variants.sku', 'variants.variant_name', 'variants.price_modifier', 'variants.stock_level', 'variants.is_active']),
    unnest([v.sku IS NULL, v.variant_name IS NULL, v.price_modifier IS NULL, v.stock_level IS NULL, v.is_active IS NULL]) FROM variants
  UNION ALL SELECT 'shop_orders', order_id::VARCHAR, unnest(['order_number', 'customer_id', 'status', 'subtotal', 'order_total', 'currency']),
    unnest([order_number IS NULL, customer_id IS NULL, status IS NULL, subtotal IS NULL, order_total IS NULL, currency IS NULL]) FROM shop_orders
  UNION ALL SELECT 'order_status_history', history_id::VARCHAR, 'to_status', to_status IS NULL FROM order_status_history
  UNION ALL SELECT 'carts', i.cart_item_id::VARCHAR, unnest(['items.product_id', 'items.quantity', 'items.unit_price']),
    unnest([i.product_id IS NULL, i.quantity IS NULL, i.unit_price IS NULL]) FROM items
)
SELECT DISTINCT t AS table_name, id AS row_id, t || '.' || c AS column_name, 'NOT_NULL' AS rule FROM checked WHERE missing
