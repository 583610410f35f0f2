-- Final per-day totals once the whole line stream is consumed: the batch result.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL)
SELECT o.order_date, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.list_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue
FROM l JOIN o ON l.order_id = o.order_id
GROUP BY o.order_date
