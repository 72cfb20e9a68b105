SELECT month(created_at)::INT AS month_num,
       strftime(make_date(2025, month(created_at)::INT, 1), '%b') AS month_label,
       sum(order_total)::DECIMAL(20,2) AS revenue,
       count(*)::BIGINT AS order_count
FROM shop_orders
WHERE year(created_at) = 2025 AND status <> 'cancelled'
GROUP BY 1, 2
