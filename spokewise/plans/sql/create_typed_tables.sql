-- Rows held by each typed table: the distinct rows of its input.
SELECT 'brands' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT * FROM brands)
UNION ALL SELECT 'categories', count(*) FROM (SELECT DISTINCT * FROM categories)
UNION ALL SELECT 'stores', count(*) FROM (SELECT DISTINCT * FROM stores)
UNION ALL SELECT 'staffs', count(*) FROM (SELECT DISTINCT * FROM staffs)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'stocks', count(*) FROM (SELECT DISTINCT * FROM stocks)
UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'order_headers', count(*) FROM (SELECT DISTINCT * FROM order_headers)
UNION ALL SELECT 'order_lines', count(*) FROM (SELECT DISTINCT * FROM order_lines)
