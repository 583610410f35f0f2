-- The final set of late-shipment alerts: one per distinct late order.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT order_id, store_id, staff_id, required_date, shipped_date,
       CAST(shipped_date - required_date AS INTEGER) AS delay_days
FROM o
WHERE required_date IS NOT NULL AND shipped_date > required_date
