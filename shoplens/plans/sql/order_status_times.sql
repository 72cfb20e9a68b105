WITH h AS (SELECT DISTINCT order_id, history_id, lower(regexp_replace(to_status, '^\s+|\s+$', '', 'g')) AS st, created_at
           FROM order_status_history)
SELECT order_id,
       min(created_at) FILTER (WHERE st = 'shipped') AS shipped_at,
       min(created_at) FILTER (WHERE st = 'delivered') AS delivered_at,
       min(created_at) FILTER (WHERE st = 'cancelled') AS cancelled_at
FROM h GROUP BY order_id
