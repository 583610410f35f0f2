-- Gross sales, discounts, net sales, mean discount and effective discount rate.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     a AS (
       SELECT sum(list_price * quantity) AS g,
              sum(list_price * quantity * discount) AS d,
              sum(list_price * quantity * (1 - discount)) AS n,
              CAST(sum(discount * 100) AS HUGEINT) AS dc, count(discount) AS dn
       FROM l),
     i AS (SELECT *, CAST(d * 10000 AS HUGEINT) AS di, CAST(g * 100 AS HUGEINT) AS gi FROM a)
SELECT CAST(round(g, 2) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(round(d, 2) AS DECIMAL(38,2)) AS total_discounts,
       CAST(round(n, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN dn > 0 THEN ((2 * dc * 100 + dn) // (2 * dn)) / 100 END AS DECIMAL(38,2)) AS avg_discount_pct,
       CAST(CASE WHEN gi <> 0 THEN sign(di) * sign(gi) * ((2 * abs(di) * 100 + abs(gi)) // (2 * abs(gi))) / 100 END
            AS DECIMAL(38,2)) AS effective_discount_rate
FROM i
