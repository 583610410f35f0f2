-- Per store with sales: orders, distinct buyers, units, net revenue and mean discount.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     g AS (
       SELECT s.store_id, any_value(s.store_name) AS store_name, any_value(s.state) AS state,
              count(DISTINCT o.order_id) AS total_orders,
              count(DISTINCT o.customer_id) AS unique_customers,
              sum(l.quantity) AS units,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS net,
              CAST(sum(l.discount * 100) AS HUGEINT) AS dc, count(l.discount) AS dn
       FROM l JOIN o ON l.order_id = o.order_id JOIN stores s ON o.store_id = s.store_id
       GROUP BY s.store_id)
SELECT store_name, state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(units AS BIGINT) AS units_sold,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(CASE WHEN dn > 0 THEN ((2 * dc * 10 + dn) // (2 * dn)) / 10 END AS DECIMAL(38,1)) AS avg_discount_pct
FROM g
