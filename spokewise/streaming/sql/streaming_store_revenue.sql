-- Final per-store totals once the whole line stream is consumed: the batch result.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.store_id, s.store_name, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(sum(l.list_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN stores s ON o.store_id = s.store_id
GROUP BY s.store_id, s.store_name
