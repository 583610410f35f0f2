-- The ten states with the most customers.
WITH c AS (SELECT DISTINCT * FROM customers)
SELECT state, CAST(count(*) AS BIGINT) AS customers FROM c WHERE state IS NOT NULL
GROUP BY state ORDER BY customers DESC, state LIMIT 10
