-- Per buying customer: orders, net lifetime value, first and last order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers)
SELECT c.customer_id, any_value(c.first_name || ' ' || c.last_name) AS customer_name,
       any_value(c.state) AS state,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS lifetime_value,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM o JOIN c ON o.customer_id = c.customer_id JOIN l ON l.order_id = o.order_id
GROUP BY c.customer_id
