-- Orders per status code with label and share of all orders.
WITH o AS (SELECT DISTINCT * FROM order_headers),
     g AS (SELECT order_status, count(*) AS n FROM o GROUP BY order_status),
     t AS (SELECT sum(n) AS total FROM g)
SELECT CASE order_status WHEN 1 THEN 'Pending' WHEN 2 THEN 'Processing'
                         WHEN 3 THEN 'Rejected' WHEN 4 THEN 'Completed' END AS status_label,
       CAST(n AS BIGINT) AS order_count,
       CAST(((2 * n * 100 * 10 + total) // (2 * total)) / 10 AS DECIMAL(38,1)) AS percentage
FROM g, t
ORDER BY order_status NULLS FIRST
