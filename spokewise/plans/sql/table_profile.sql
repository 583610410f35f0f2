-- Rows, columns and null cells per raw table.
SELECT 'brands' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 2 AS column_count,
       CAST(count(*) FILTER (WHERE brand_id IS NULL) + count(*) FILTER (WHERE brand_name IS NULL) AS BIGINT) AS null_cells
FROM brands
UNION ALL
SELECT 'categories', count(*), 2,
       count(*) FILTER (WHERE category_id IS NULL) + count(*) FILTER (WHERE category_name IS NULL)
FROM categories
UNION ALL
SELECT 'stores', count(*), 8,
       count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE store_name IS NULL)
       + count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE email IS NULL)
       + count(*) FILTER (WHERE street IS NULL) + count(*) FILTER (WHERE city IS NULL)
       + count(*) FILTER (WHERE state IS NULL) + count(*) FILTER (WHERE zip_code IS NULL)
FROM stores
UNION ALL
SELECT 'staffs', count(*), 8,
       count(*) FILTER (WHERE staff_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL)
       + count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE email IS NULL)
       + count(*) FILTER (WHERE phone IS NULL) + count(*) FILTER (WHERE active IS NULL)
       + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE manager_id IS NULL)
FROM staffs
UNION ALL
SELECT 'products', count(*), 6,
       count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_name IS NULL)
       + count(*) FILTER (WHERE brand_id IS NULL) + count(*) FILTER (WHERE category_id IS NULL)
       + count(*) FILTER (WHERE model_year IS NULL) + count(*) FILTER (WHERE list_price IS NULL)
FROM products
UNION ALL
SELECT 'stocks', count(*), 3,
       count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL)
       + count(*) FILTER (WHERE quantity IS NULL)
FROM stocks
UNION ALL
SELECT 'customers', count(*), 9,
       count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL)
       + count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE phone IS NULL)
       + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE street IS NULL)
       + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE state IS NULL)
       + count(*) FILTER (WHERE zip_code IS NULL)
FROM customers
UNION ALL
SELECT 'order_headers', count(*), 8,
       count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL)
       + count(*) FILTER (WHERE order_status IS NULL) + count(*) FILTER (WHERE order_date IS NULL)
       + count(*) FILTER (WHERE required_date IS NULL) + count(*) FILTER (WHERE shipped_date IS NULL)
       + count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE staff_id IS NULL)
FROM order_headers
UNION ALL
SELECT 'order_lines', count(*), 6,
       count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE item_id IS NULL)
       + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE quantity IS NULL)
       + count(*) FILTER (WHERE list_price IS NULL) + count(*) FILTER (WHERE discount IS NULL)
FROM order_lines
