-- Dashboard extract: every late-shipped order with customer name, dates, delay and store.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, c.first_name || ' ' || c.last_name AS full_name, o.order_date, o.required_date,
       o.shipped_date, CAST(o.shipped_date - o.required_date AS INTEGER) AS delay_days, s.store_name
FROM o JOIN stores s ON o.store_id = s.store_id JOIN c ON o.customer_id = c.customer_id
WHERE o.shipped_date - o.required_date > 0
ORDER BY o.order_id
