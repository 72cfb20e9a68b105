WITH h AS (
  SELECT DISTINCT history_id, order_id, lower(regexp_replace(to_status, '^\s+|\s+$', '', 'g')) AS st,
         lower(regexp_replace(from_status, '^\s+|\s+$', '', 'g')) AS fr, note, created_at
  FROM order_status_history
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC NULLS LAST, history_id DESC) AS rn_all,
         row_number() OVER (PARTITION BY order_id, st = 'cancelled' ORDER BY created_at DESC NULLS LAST, history_id DESC) AS rn_st
  FROM h
), per AS (
  SELECT order_id,
         max(st) FILTER (WHERE rn_all = 1) AS last_status,
         min(created_at) FILTER (WHERE st = 'shipped') AS first_shipped,
         min(created_at) FILTER (WHERE st = 'delivered') AS first_delivered,
         min(created_at) FILTER (WHERE st = 'cancelled') AS first_cancelled,
         bool_or(st = 'cancelled') AS has_cancel,
         max(note) FILTER (WHERE st = 'cancelled' AND rn_st = 1) AS cancel_note,
         bool_or(st = 'cancelled' AND (fr IS NULL OR fr <> 'cancelled')) AS enters_cancel
  FROM ranked GROUP BY order_id
), units AS (SELECT order_id, sum(quantity) AS u FROM order_lines GROUP BY order_id)
SELECT o.order_id,
       coalesce(p.last_status, o.status) AS status,
       coalesce(o.shipped_at, p.first_shipped) AS shipped_at,
       coalesce(o.delivered_at, p.first_delivered) AS delivered_at,
       coalesce(o.cancelled_at, p.first_cancelled) AS cancelled_at,
       CASE WHEN p.has_cancel THEN p.cancel_note ELSE o.cancel_reason END AS cancel_reason,
       (CASE WHEN p.enters_cancel THEN coalesce(u.u, 0) ELSE 0 END)::BIGINT AS restored_units
FROM shop_orders o LEFT JOIN per p USING (order_id) LEFT JOIN units u USING (order_id)
