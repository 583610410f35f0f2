-- Orders shipped late or not at all, with customer, store and delay.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers)
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name, s.store_name,
       o.order_date, o.required_date, o.shipped_date,
       CAST(o.shipped_date - o.required_date AS INTEGER) AS days_delayed,
       CASE WHEN o.shipped_date IS NULL THEN 'Not Shipped' ELSE 'Delayed' END AS shipment_status
FROM o JOIN c ON o.customer_id = c.customer_id JOIN stores s ON o.store_id = s.store_id
WHERE o.shipped_date IS NULL OR (o.required_date IS NOT NULL AND o.shipped_date > o.required_date)
ORDER BY days_delayed DESC NULLS LAST
