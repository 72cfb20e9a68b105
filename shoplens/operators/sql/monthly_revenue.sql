SELECT year(created_at)::INT AS yr, month(created_at)::INT AS mo,
       strftime(make_date(year(created_at)::INT, month(created_at)::INT, 1), '%b %Y') AS month_label,
       count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       sum(subtotal)::DECIMAL(20,2) AS gross_revenue,
       sum(discount_amount)::DECIMAL(20,2) AS total_discounts,
       sum(order_total)::DECIMAL(20,2) AS net_revenue,
       ((sign(sum((order_total * 100)::HUGEINT)) * ((2 * abs(sum((order_total * 100)::HUGEINT)) + count(order_total))
        // (2 * count(order_total))))::DECIMAL(38,0) * 0.01)::DECIMAL(14,2) AS avg_order_value,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancellations,
       coalesce(sum(order_total) FILTER (WHERE status = 'cancelled'), 0)::DECIMAL(20,2) AS cancelled_revenue
FROM shop_orders
GROUP BY 1, 2, 3
