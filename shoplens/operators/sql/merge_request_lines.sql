WITH items AS (SELECT c.cart_id, unnest(c.items) AS it FROM carts c),
m AS (SELECT cart_id, it.product_id AS product_id, sum(it.quantity)::BIGINT AS quantity FROM items GROUP BY 1, 2)
SELECT m.cart_id, m.product_id, m.quantity, p.stock_level AS stock, coalesce(m.quantity <= p.stock_level, false) AS within_stock
FROM m LEFT JOIN products p ON p.product_id = m.product_id
