-- Orders of any status shipped after their required date, with delay and store name.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.required_date, o.shipped_date,
       o.store_id, o.staff_id, CAST(o.shipped_date - o.required_date AS INTEGER) AS delay_days, s.store_name
FROM o JOIN stores s ON o.store_id = s.store_id
WHERE o.shipped_date - o.required_date > 0
