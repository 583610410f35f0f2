-- Orders and net revenue per calendar month of order date, all statuses.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL)
SELECT CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(month(o.order_date) AS INTEGER) AS month,
       strftime(o.order_date, '%Y-%m') AS month_label,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id
GROUP BY 1, 2, 3
ORDER BY 1, 2
