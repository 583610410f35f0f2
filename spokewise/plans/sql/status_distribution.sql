-- Orders per status label, most frequent first.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE order_status IS NOT NULL)
SELECT CASE order_status WHEN 1 THEN 'Pending' WHEN 2 THEN 'Processing' WHEN 3 THEN 'Rejected'
                         WHEN 4 THEN 'Completed' ELSE CAST(order_status AS VARCHAR) END AS status,
       CAST(count(*) AS BIGINT) AS count
FROM o GROUP BY 1 ORDER BY count DESC
