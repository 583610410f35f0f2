-- Rows and share per stock band.
WITH k AS (SELECT DISTINCT * FROM stocks),
     d AS (
       SELECT k.store_id, k.product_id, k.quantity, s.store_name, p.product_name, p.category_id, g.category_name,
              CASE WHEN k.quantity = 0 THEN 'Out of Stock' WHEN k.quantity < 5 THEN 'Low Stock'
                   WHEN k.quantity < 20 THEN 'Moderate' ELSE 'Well Stocked' END AS status
       FROM k JOIN stores s ON k.store_id = s.store_id
              JOIN products p ON k.product_id = p.product_id
              JOIN categories g ON p.category_id = g.category_id),
     g AS (SELECT status, count(*) AS n FROM d GROUP BY status), t AS (SELECT sum(n) AS total FROM g)
SELECT status, CAST(n AS BIGINT) AS count,
       CAST(((2 * n * 100 * 10 + total) // (2 * total)) / 10 AS DECIMAL(38,1)) AS share_pct
FROM g, t ORDER BY count DESC
