-- Customers per state as stored, with phone coverage.
WITH c AS (SELECT DISTINCT * FROM customers),
     g AS (SELECT state, count(*) AS n, count(phone) AS ph FROM c GROUP BY state)
SELECT state, CAST(n AS BIGINT) AS customer_count, CAST(ph AS BIGINT) AS has_phone,
       CAST(((2 * ph * 100 * 10 + n) // (2 * n)) / 10 AS DECIMAL(38,1)) AS phone_coverage_pct
FROM g
ORDER BY customer_count DESC
