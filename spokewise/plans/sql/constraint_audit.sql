-- Declared key, reference, not-null and width rules with their violating raw rows.
SELECT 'brands' AS table_name, 'PRIMARY KEY' AS constraint_type, 'brand_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT brand_id FROM brands WHERE brand_id IS NOT NULL)) AS BIGINT) AS violations FROM brands
UNION ALL
SELECT 'categories' AS table_name, 'PRIMARY KEY' AS constraint_type, 'category_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT category_id FROM categories WHERE category_id IS NOT NULL)) AS BIGINT) AS violations FROM categories
UNION ALL
SELECT 'stores' AS table_name, 'PRIMARY KEY' AS constraint_type, 'store_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL)) AS BIGINT) AS violations FROM stores
UNION ALL
SELECT 'staffs' AS table_name, 'PRIMARY KEY' AS constraint_type, 'staff_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT staff_id FROM staffs WHERE staff_id IS NOT NULL)) AS BIGINT) AS violations FROM staffs
UNION ALL
SELECT 'products' AS table_name, 'PRIMARY KEY' AS constraint_type, 'product_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'stocks' AS table_name, 'PRIMARY KEY' AS constraint_type, 'store_id,product_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id FROM stocks WHERE store_id IS NOT NULL AND product_id IS NOT NULL)) AS BIGINT) AS violations FROM stocks
UNION ALL
SELECT 'customers' AS table_name, 'PRIMARY KEY' AS constraint_type, 'customer_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'order_headers' AS table_name, 'PRIMARY KEY' AS constraint_type, 'order_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'PRIMARY KEY' AS constraint_type, 'order_id,item_id' AS columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, item_id FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL)) AS BIGINT) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines', 'FOREIGN KEY', 'order_id', CAST(count(*) AS BIGINT) FROM order_lines x
       WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_lines', 'FOREIGN KEY', 'product_id', CAST(count(*) AS BIGINT) FROM order_lines x
       WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'order_headers', 'FOREIGN KEY', 'customer_id', CAST(count(*) AS BIGINT) FROM order_headers x
       WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_headers', 'FOREIGN KEY', 'store_id', CAST(count(*) AS BIGINT) FROM order_headers x
       WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'order_headers', 'FOREIGN KEY', 'staff_id', CAST(count(*) AS BIGINT) FROM order_headers x
       WHERE x.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staffs y WHERE y.staff_id = x.staff_id)
UNION ALL
SELECT 'staffs', 'FOREIGN KEY', 'store_id', CAST(count(*) AS BIGINT) FROM staffs x
       WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'products', 'FOREIGN KEY', 'brand_id', CAST(count(*) AS BIGINT) FROM products x
       WHERE x.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands y WHERE y.brand_id = x.brand_id)
UNION ALL
SELECT 'products', 'FOREIGN KEY', 'category_id', CAST(count(*) AS BIGINT) FROM products x
       WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'stocks', 'FOREIGN KEY', 'store_id', CAST(count(*) AS BIGINT) FROM stocks x
       WHERE x.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'stocks', 'FOREIGN KEY', 'product_id', CAST(count(*) AS BIGINT) FROM stocks x
       WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'brands', 'NOT NULL', 'brand_name', CAST(count(*) FILTER (WHERE brand_name IS NULL) AS BIGINT) FROM brands
UNION ALL
SELECT 'categories', 'NOT NULL', 'category_name', CAST(count(*) FILTER (WHERE category_name IS NULL) AS BIGINT) FROM categories
UNION ALL
SELECT 'stores', 'NOT NULL', 'store_name', CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) FROM stores
UNION ALL
SELECT 'products', 'NOT NULL', 'product_name', CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'stores', 'WIDTH', 'store_name', CAST(count(*) FILTER (WHERE length(store_name) > 100) AS BIGINT) FROM stores
UNION ALL
SELECT 'stores', 'WIDTH', 'phone', CAST(count(*) FILTER (WHERE length(phone) > 20) AS BIGINT) FROM stores
UNION ALL
SELECT 'stores', 'WIDTH', 'email', CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) FROM stores
UNION ALL
SELECT 'stores', 'WIDTH', 'street', CAST(count(*) FILTER (WHERE length(street) > 255) AS BIGINT) FROM stores
UNION ALL
SELECT 'stores', 'WIDTH', 'city', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM stores
UNION ALL
SELECT 'stores', 'WIDTH', 'state', CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) FROM stores
UNION ALL
SELECT 'staffs', 'WIDTH', 'first_name', CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) FROM staffs
UNION ALL
SELECT 'staffs', 'WIDTH', 'last_name', CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) FROM staffs
UNION ALL
SELECT 'staffs', 'WIDTH', 'email', CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) FROM staffs
UNION ALL
SELECT 'staffs', 'WIDTH', 'phone', CAST(count(*) FILTER (WHERE length(phone) > 20) AS BIGINT) FROM staffs
UNION ALL
SELECT 'products', 'WIDTH', 'product_name', CAST(count(*) FILTER (WHERE length(product_name) > 255) AS BIGINT) FROM products
UNION ALL
SELECT 'customers', 'WIDTH', 'first_name', CAST(count(*) FILTER (WHERE length(first_name) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'last_name', CAST(count(*) FILTER (WHERE length(last_name) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'phone', CAST(count(*) FILTER (WHERE length(phone) > 20) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'email', CAST(count(*) FILTER (WHERE length(email) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'street', CAST(count(*) FILTER (WHERE length(street) > 255) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'city', CAST(count(*) FILTER (WHERE length(city) > 100) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'WIDTH', 'state', CAST(count(*) FILTER (WHERE length(state) > 2) AS BIGINT) FROM customers
