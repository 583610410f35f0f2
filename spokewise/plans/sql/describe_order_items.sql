-- Summary statistics of the order line columns and line revenue.
WITH l AS (SELECT *, list_price * quantity * (1 - discount) AS revenue FROM order_lines)
SELECT 'order_id' AS column_name, CAST(count(CAST(order_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(order_id AS DOUBLE)) AS mean, stddev_samp(CAST(order_id AS DOUBLE)) AS std,
       min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS p75, max(CAST(order_id AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'item_id' AS column_name, CAST(count(CAST(item_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(item_id AS DOUBLE)) AS mean, stddev_samp(CAST(item_id AS DOUBLE)) AS std,
       min(CAST(item_id AS DOUBLE)) AS min, quantile_cont(CAST(item_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(item_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(item_id AS DOUBLE), 0.75) AS p75, max(CAST(item_id AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'product_id' AS column_name, CAST(count(CAST(product_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(product_id AS DOUBLE)) AS mean, stddev_samp(CAST(product_id AS DOUBLE)) AS std,
       min(CAST(product_id AS DOUBLE)) AS min, quantile_cont(CAST(product_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_id AS DOUBLE), 0.75) AS p75, max(CAST(product_id AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'quantity' AS column_name, CAST(count(CAST(quantity AS DOUBLE)) AS BIGINT) AS count, avg(CAST(quantity AS DOUBLE)) AS mean, stddev_samp(CAST(quantity AS DOUBLE)) AS std,
       min(CAST(quantity AS DOUBLE)) AS min, quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(quantity AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS p75, max(CAST(quantity AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'list_price' AS column_name, CAST(count(CAST(list_price AS DOUBLE)) AS BIGINT) AS count, avg(CAST(list_price AS DOUBLE)) AS mean, stddev_samp(CAST(list_price AS DOUBLE)) AS std,
       min(CAST(list_price AS DOUBLE)) AS min, quantile_cont(CAST(list_price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(list_price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(list_price AS DOUBLE), 0.75) AS p75, max(CAST(list_price AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'discount' AS column_name, CAST(count(CAST(discount AS DOUBLE)) AS BIGINT) AS count, avg(CAST(discount AS DOUBLE)) AS mean, stddev_samp(CAST(discount AS DOUBLE)) AS std,
       min(CAST(discount AS DOUBLE)) AS min, quantile_cont(CAST(discount AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(discount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(discount AS DOUBLE), 0.75) AS p75, max(CAST(discount AS DOUBLE)) AS max
FROM l
UNION ALL
SELECT 'revenue' AS column_name, CAST(count(CAST(revenue AS DOUBLE)) AS BIGINT) AS count, avg(CAST(revenue AS DOUBLE)) AS mean, stddev_samp(CAST(revenue AS DOUBLE)) AS std,
       min(CAST(revenue AS DOUBLE)) AS min, quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS p75, max(CAST(revenue AS DOUBLE)) AS max
FROM l
