-- Units, net revenue, discount given and mean discount per category, orphan lines included.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     g AS (
       SELECT c.category_name,
              sum(l.quantity) AS units,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS net,
              sum(l.list_price * l.quantity * l.discount) AS disc,
              CAST(sum(l.discount * 100) AS HUGEINT) AS dc, count(l.discount) AS dn
       FROM l JOIN products p ON l.product_id = p.product_id
              JOIN categories c ON p.category_id = c.category_id
       GROUP BY c.category_name)
SELECT category_name,
       CAST(units AS BIGINT) AS units_sold,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(round(disc, 2) AS DECIMAL(38,2)) AS total_discount_given,
       CAST(CASE WHEN dn > 0 THEN ((2 * dc * 10 + dn) // (2 * dn)) / 10 END AS DECIMAL(38,1)) AS avg_discount_pct
FROM g
ORDER BY net_revenue DESC
