-- Net revenue per order year with previous year and growth.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers WHERE order_date IS NOT NULL),
     y AS (
       SELECT CAST(year(o.order_date) AS INTEGER) AS year,
              CAST(round(sum(l.list_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(38,2)) AS revenue
       FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1),
     w AS (SELECT year, revenue, lag(revenue) OVER (ORDER BY year) AS prev FROM y),
     i AS (SELECT *, CAST((revenue - prev) * 100 * 100 AS HUGEINT) AS num, CAST(prev * 100 AS HUGEINT) AS den FROM w)
SELECT year, revenue, prev AS prev_year_revenue,
       CAST(CASE WHEN den <> 0 THEN sign(num) * sign(den) * ((2 * abs(num) * 10 + abs(den)) // (2 * abs(den))) / 10 END
            AS DECIMAL(38,1)) AS yoy_growth_pct
FROM i
ORDER BY year
