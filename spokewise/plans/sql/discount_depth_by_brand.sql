-- Per brand and whole-percent discount level: orders, units, net revenue and share of the brand's
-- units, over lines of every status whose order exists.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT order_id FROM order_headers),
     g AS (
       SELECT b.brand_name, CAST(l.discount * 100 AS INTEGER) AS discount_pct,
              count(DISTINCT l.order_id) AS orders, sum(l.quantity) AS units,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS net
       FROM l JOIN products p ON l.product_id = p.product_id
              JOIN brands b ON p.brand_id = b.brand_id
       WHERE l.order_id IN (SELECT order_id FROM o)
       GROUP BY 1, 2),
     s AS (SELECT *, sum(units) OVER (PARTITION BY brand_name) AS brand_units FROM g)
SELECT brand_name, discount_pct,
       CAST(orders AS BIGINT) AS orders,
       CAST(units AS BIGINT) AS units_sold,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN brand_units <> 0 THEN
              sign(units) * sign(brand_units) * ((2 * abs(units) * 100 * 10 + abs(brand_units)) // (2 * abs(brand_units))) / 10
            END AS DECIMAL(38,1)) AS unit_share_pct
FROM s
ORDER BY brand_name, discount_pct NULLS FIRST
