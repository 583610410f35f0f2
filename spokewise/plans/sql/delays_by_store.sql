-- Number and mean delay of late shipments per store.
WITH o AS (SELECT DISTINCT * FROM order_headers)
SELECT s.store_name, CAST(count(*) AS BIGINT) AS count, avg(o.shipped_date - o.required_date) AS mean
FROM o JOIN stores s ON o.store_id = s.store_id
WHERE o.shipped_date - o.required_date > 0
GROUP BY s.store_name
