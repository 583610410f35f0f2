-- Count, longest and mean delay of late shipments.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     d AS (SELECT CAST(o.shipped_date - o.required_date AS INTEGER) AS delay_days
           FROM o JOIN stores s ON o.store_id = s.store_id WHERE o.shipped_date - o.required_date > 0)
SELECT CAST(count(*) AS BIGINT) AS delayed_count, max(delay_days) AS max_delay_days,
       avg(delay_days) AS avg_delay_days
FROM d
