-- Rows read, repeats dropped, rows quarantined and rows written per extract.
SELECT 'brands' AS table_name, CAST((SELECT count(*) FROM brands) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM brands) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brands)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM brands) d WHERE (d.brand_id IS NULL)) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM brands) d WHERE NOT ((d.brand_id IS NULL))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'categories' AS table_name, CAST((SELECT count(*) FROM categories) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM categories) d WHERE (d.category_id IS NULL)) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM categories) d WHERE NOT ((d.category_id IS NULL))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'stores' AS table_name, CAST((SELECT count(*) FROM stores) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM stores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stores) d WHERE (d.store_id IS NULL)) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stores) d WHERE NOT ((d.store_id IS NULL))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'staffs' AS table_name, CAST((SELECT count(*) FROM staffs) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM staffs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staffs)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staffs) d WHERE (d.staff_id IS NULL) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id)))) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staffs) d WHERE NOT ((d.staff_id IS NULL) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id))))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'products' AS table_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products) d WHERE (d.product_id IS NULL) OR ((d.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands y WHERE y.brand_id = d.brand_id))) OR ((d.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = d.category_id)))) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM products) d WHERE NOT ((d.product_id IS NULL) OR ((d.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands y WHERE y.brand_id = d.brand_id))) OR ((d.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = d.category_id))))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'stocks' AS table_name, CAST((SELECT count(*) FROM stocks) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM stocks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stocks)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stocks) d WHERE (d.store_id IS NULL OR d.product_id IS NULL) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id))) OR ((d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id)))) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stocks) d WHERE NOT ((d.store_id IS NULL OR d.product_id IS NULL) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id))) OR ((d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id))))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customers) d WHERE (d.customer_id IS NULL)) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM customers) d WHERE NOT ((d.customer_id IS NULL))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'order_headers' AS table_name, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) d WHERE (d.order_id IS NULL) OR ((d.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = d.customer_id))) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id))) OR ((d.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staffs y WHERE y.staff_id = d.staff_id)))) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) d WHERE NOT ((d.order_id IS NULL) OR ((d.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = d.customer_id))) OR ((d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = d.store_id))) OR ((d.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staffs y WHERE y.staff_id = d.staff_id))))) AS BIGINT) AS rows_written
UNION ALL
SELECT 'order_lines' AS table_name, CAST((SELECT count(*) FROM order_lines) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicates_dropped,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d WHERE (d.order_id IS NULL OR d.item_id IS NULL) OR ((d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = d.order_id))) OR ((d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id)))) AS BIGINT) AS rows_quarantined,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d WHERE NOT ((d.order_id IS NULL OR d.item_id IS NULL) OR ((d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = d.order_id))) OR ((d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id))))) AS BIGINT) AS rows_written
