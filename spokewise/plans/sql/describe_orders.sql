-- Summary statistics of the order header columns, dates in days since 1970-01-01.
SELECT 'order_id' AS column_name, CAST(count(CAST(order_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(order_id AS DOUBLE)) AS mean, stddev_samp(CAST(order_id AS DOUBLE)) AS std,
       min(CAST(order_id AS DOUBLE)) AS min, quantile_cont(CAST(order_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(order_id AS DOUBLE), 0.75) AS p75, max(CAST(order_id AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'customer_id' AS column_name, CAST(count(CAST(customer_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(customer_id AS DOUBLE)) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std,
       min(CAST(customer_id AS DOUBLE)) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, max(CAST(customer_id AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'order_status' AS column_name, CAST(count(CAST(order_status AS DOUBLE)) AS BIGINT) AS count, avg(CAST(order_status AS DOUBLE)) AS mean, stddev_samp(CAST(order_status AS DOUBLE)) AS std,
       min(CAST(order_status AS DOUBLE)) AS min, quantile_cont(CAST(order_status AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_status AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(order_status AS DOUBLE), 0.75) AS p75, max(CAST(order_status AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'store_id' AS column_name, CAST(count(CAST(store_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(store_id AS DOUBLE)) AS mean, stddev_samp(CAST(store_id AS DOUBLE)) AS std,
       min(CAST(store_id AS DOUBLE)) AS min, quantile_cont(CAST(store_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(store_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(store_id AS DOUBLE), 0.75) AS p75, max(CAST(store_id AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'staff_id' AS column_name, CAST(count(CAST(staff_id AS DOUBLE)) AS BIGINT) AS count, avg(CAST(staff_id AS DOUBLE)) AS mean, stddev_samp(CAST(staff_id AS DOUBLE)) AS std,
       min(CAST(staff_id AS DOUBLE)) AS min, quantile_cont(CAST(staff_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(staff_id AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(staff_id AS DOUBLE), 0.75) AS p75, max(CAST(staff_id AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'order_date' AS column_name, CAST(count(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE)) AS BIGINT) AS count, avg(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE)) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE)) AS min, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE), 0.75) AS p75, max(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'required_date' AS column_name, CAST(count(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE)) AS BIGINT) AS count, avg(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE)) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE)) AS min, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE), 0.75) AS p75, max(CAST(date_diff('day', DATE '1970-01-01', required_date) AS DOUBLE)) AS max
FROM order_headers
UNION ALL
SELECT 'shipped_date' AS column_name, CAST(count(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE)) AS BIGINT) AS count, avg(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE)) AS mean, CAST(NULL AS DOUBLE) AS std,
       min(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE)) AS min, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE), 0.75) AS p75, max(CAST(date_diff('day', DATE '1970-01-01', shipped_date) AS DOUBLE)) AS max
FROM order_headers
