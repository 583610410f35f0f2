-- Company-wide ranking of employees per order store by unrounded net revenue.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     g AS (
       SELECT st.staff_id, s.store_id,
              any_value(st.first_name || ' ' || st.last_name) AS staff_name,
              any_value(s.store_name) AS store_name,
              count(DISTINCT o.order_id) AS orders_handled,
              sum(l.list_price * l.quantity * (1 - l.discount)) AS net
       FROM o JOIN staffs st ON o.staff_id = st.staff_id
              JOIN stores s ON o.store_id = s.store_id
              JOIN l ON l.order_id = o.order_id
       GROUP BY st.staff_id, s.store_id)
SELECT staff_name, store_name, CAST(orders_handled AS BIGINT) AS orders_handled,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY net DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
