-- The ten city names with the most customers.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT city, CAST(count(*) AS BIGINT) AS customers FROM c WHERE city IS NOT NULL
GROUP BY city ORDER BY customers DESC, city LIMIT 10
