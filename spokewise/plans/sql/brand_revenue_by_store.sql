-- Net revenue of every store and brand pair with sales.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.store_name, b.brand_name,
       CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id
       JOIN stores s ON o.store_id = s.store_id
       JOIN products p ON l.product_id = p.product_id
       JOIN brands b ON p.brand_id = b.brand_id
GROUP BY s.store_name, b.brand_name
ORDER BY s.store_name, revenue DESC
