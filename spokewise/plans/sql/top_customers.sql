-- The 50 customers with the highest net purchases, all statuses.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers),
     g AS (
       SELECT c.customer_id,
              any_value(c.first_name || ' ' || c.last_name) AS customer_name,
              any_value(c.state) AS state, any_value(c.city) AS city,
              count(DISTINCT o.order_id) AS total_orders,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS value,
              max(o.order_date) AS last_order_date
       FROM o JOIN c ON o.customer_id = c.customer_id JOIN l ON l.order_id = o.order_id
       GROUP BY c.customer_id)
SELECT customer_id, customer_name, state, city,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(round(value, 2) AS DECIMAL(38,2)) AS lifetime_value,
       last_order_date
FROM g
ORDER BY value DESC NULLS LAST, customer_id
LIMIT 50
