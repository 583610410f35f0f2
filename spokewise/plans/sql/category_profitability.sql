-- Gross and net revenue, units, mean discount and discount lost per category, completed orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers WHERE order_status = 4)
SELECT g.category_name,
       CAST(sum(l.list_price * l.quantity) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(sum(l.list_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       100 * avg(CAST(l.discount AS DOUBLE)) AS avg_discount_pct,
       CAST(sum(l.list_price * l.quantity) - sum(l.list_price * l.quantity * (1 - l.discount)) AS DECIMAL(38,4)) AS discount_lost
FROM l JOIN products p ON l.product_id = p.product_id
       JOIN categories g ON p.category_id = g.category_id
WHERE l.order_id IN (SELECT order_id FROM o)
GROUP BY g.category_name
ORDER BY net_revenue DESC
