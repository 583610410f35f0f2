-- Orders, units and net revenue per store, all statuses.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.store_name, s.state, s.city,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN stores s ON o.store_id = s.store_id
GROUP BY s.store_name, s.state, s.city
ORDER BY total_revenue DESC
