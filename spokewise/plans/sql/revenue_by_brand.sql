-- Orders, units and net revenue per brand name over lines whose order exists.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers)
SELECT b.brand_name,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN o ON l.order_id = o.order_id
       JOIN products p ON l.product_id = p.product_id
       JOIN brands b ON p.brand_id = b.brand_id
GROUP BY b.brand_name
ORDER BY total_revenue DESC
