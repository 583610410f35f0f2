-- Earliest and latest order date.
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM order_headers
