-- The 20 products with the most units sold over every line.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     g AS (
       SELECT p.product_id, any_value(p.product_name) AS product_name,
              any_value(b.brand_name) AS brand_name, any_value(c.category_name) AS category_name,
              sum(l.quantity) AS units,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS net
       FROM l JOIN products p ON l.product_id = p.product_id
              JOIN brands b ON p.brand_id = b.brand_id
              JOIN categories c ON p.category_id = c.category_id
       GROUP BY p.product_id)
SELECT product_id, product_name, brand_name, category_name,
       CAST(units AS BIGINT) AS units_sold,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS revenue
FROM g
ORDER BY units DESC NULLS LAST, product_id
LIMIT 20
