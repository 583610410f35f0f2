-- Row counts of the six published views.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers),
     k AS (SELECT DISTINCT * FROM stocks),
     bp AS (SELECT p.* FROM products p JOIN brands b ON p.brand_id = b.brand_id
                                       JOIN categories g ON p.category_id = g.category_id)
SELECT 'vw_order_details' AS view_name, CAST(count(*) AS BIGINT) AS row_count
  FROM l JOIN o ON l.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
         JOIN stores s ON o.store_id = s.store_id JOIN staffs st ON o.staff_id = st.staff_id
         JOIN bp ON l.product_id = bp.product_id
UNION ALL
SELECT 'vw_store_kpis', CAST(count(DISTINCT s.store_id) AS BIGINT)
  FROM l JOIN o ON l.order_id = o.order_id JOIN stores s ON o.store_id = s.store_id
UNION ALL
SELECT 'vw_monthly_revenue', CAST(count(DISTINCT date_trunc('month', o.order_date)) AS BIGINT)
  FROM l JOIN o ON l.order_id = o.order_id WHERE o.order_date IS NOT NULL
UNION ALL
SELECT 'vw_staff_leaderboard', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT o.staff_id, o.store_id
  FROM o JOIN staffs st ON o.staff_id = st.staff_id JOIN stores s ON o.store_id = s.store_id
         JOIN l ON l.order_id = o.order_id)
UNION ALL
SELECT 'vw_inventory_health', CAST(count(*) AS BIGINT)
  FROM k JOIN stores s ON k.store_id = s.store_id JOIN bp ON k.product_id = bp.product_id
UNION ALL
SELECT 'vw_customer_ltv', CAST(count(DISTINCT c.customer_id) AS BIGINT)
  FROM o JOIN c ON o.customer_id = c.customer_id JOIN l ON l.order_id = o.order_id
