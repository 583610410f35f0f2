-- The five integrity checks.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers)
SELECT 'Orphan order_items' AS check_name,
       CAST((SELECT count(*) FROM l WHERE l.order_id NOT IN (SELECT order_id FROM o)) AS BIGINT) AS issues
UNION ALL
SELECT 'Staffs without valid store',
       CAST((SELECT count(*) FROM staffs st WHERE st.store_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = st.store_id)) AS BIGINT)
UNION ALL
SELECT 'Products without valid brand',
       CAST((SELECT count(*) FROM products p WHERE p.brand_id IS NULL
             OR NOT EXISTS (SELECT 1 FROM brands b WHERE b.brand_id = p.brand_id)) AS BIGINT)
UNION ALL
SELECT 'Delayed shipments', CAST((SELECT count(*) FROM o WHERE shipped_date > required_date) AS BIGINT)
UNION ALL
SELECT 'Orders not yet shipped', CAST((SELECT count(*) FROM o WHERE shipped_date IS NULL) AS BIGINT)
