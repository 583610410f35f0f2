-- The 15 lowest stock rows under five units, with the number of such rows.
WITH k AS (SELECT DISTINCT * FROM stocks),
     d AS (
       SELECT k.store_id, k.product_id, k.quantity, s.store_name, p.product_name, p.category_id, g.category_name,
              CASE WHEN k.quantity = 0 THEN 'Out of Stock' WHEN k.quantity < 5 THEN 'Low Stock'
                   WHEN k.quantity < 20 THEN 'Moderate' ELSE 'Well Stocked' END AS status
       FROM k JOIN stores s ON k.store_id = s.store_id
              JOIN products p ON k.product_id = p.product_id
              JOIN categories g ON p.category_id = g.category_id),
     q AS (SELECT * FROM d WHERE quantity IS NOT NULL AND quantity < 5)
SELECT store_name, product_name, category_name, quantity, (SELECT CAST(count(*) AS BIGINT) FROM q) AS low_stock_total
FROM q ORDER BY quantity, store_id, product_id LIMIT 15
