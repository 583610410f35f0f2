-- One row per store: revenue of all and completed orders, shipping exceptions and stock.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     k AS (SELECT DISTINCT * FROM stocks),
     sales AS (
       SELECT o.store_id, sum(l.list_price * l.quantity * (1 - l.discount)) AS all_rev,
              sum(CASE WHEN o.order_status = 4 THEN l.list_price * l.quantity * (1 - l.discount) END) AS done_rev
       FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.store_id),
     ship AS (
       SELECT store_id, count(*) FILTER (WHERE required_date IS NOT NULL AND shipped_date > required_date) AS late,
              count(*) FILTER (WHERE shipped_date IS NULL) AS unshipped
       FROM o GROUP BY store_id),
     stock AS (SELECT store_id, sum(quantity) AS units, count(*) FILTER (WHERE quantity = 0) AS oos FROM k GROUP BY store_id)
SELECT s.store_id, s.store_name,
       CAST(coalesce(sales.all_rev, 0) AS DECIMAL(38,4)) AS all_revenue,
       CAST(coalesce(sales.done_rev, 0) AS DECIMAL(38,4)) AS completed_revenue,
       CAST(coalesce(ship.late, 0) AS BIGINT) AS late_orders,
       CAST(coalesce(ship.unshipped, 0) AS BIGINT) AS unshipped_orders,
       CAST(coalesce(stock.units, 0) AS BIGINT) AS stock_units,
       CAST(coalesce(stock.oos, 0) AS BIGINT) AS out_of_stock
FROM stores s LEFT JOIN sales ON sales.store_id = s.store_id
              LEFT JOIN ship ON ship.store_id = s.store_id
              LEFT JOIN stock ON stock.store_id = s.store_id
