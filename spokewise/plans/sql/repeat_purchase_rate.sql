-- Per month of each customer's first completed order: new customers, those with another completed
-- order within 90 days of the first (same day included), and their share in percent.
WITH o AS (
       SELECT DISTINCT order_id, customer_id, order_date FROM order_headers
       WHERE order_status = 4 AND customer_id IS NOT NULL AND order_date IS NOT NULL),
     f AS (SELECT customer_id, min(order_date) AS first_date FROM o GROUP BY customer_id),
     c AS (
       SELECT f.customer_id, f.first_date,
              count(*) FILTER (WHERE o.order_date <= f.first_date + INTERVAL 90 DAY) AS early
       FROM f JOIN o ON o.customer_id = f.customer_id
       GROUP BY f.customer_id, f.first_date)
SELECT strftime(first_date, '%Y-%m') AS first_order_month,
       CAST(count(*) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE early >= 2) AS BIGINT) AS repeat_customers,
       CAST(((2 * count(*) FILTER (WHERE early >= 2) * 1000 + count(*)) // (2 * count(*))) / 10 AS DECIMAL(38,1))
         AS repeat_rate_pct
FROM c
GROUP BY 1
ORDER BY 1
