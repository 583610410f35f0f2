-- Per employee who handled orders: home store, orders handled, orders at a store other than the
-- home store (both stores known), and that share in percent.
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE staff_id IS NOT NULL)
SELECT st.staff_id, st.first_name || ' ' || st.last_name AS staff_name, hs.store_name AS home_store,
       CAST(count(*) AS BIGINT) AS orders_handled,
       CAST(count(*) FILTER (WHERE o.store_id IS NOT NULL AND st.store_id IS NOT NULL AND o.store_id <> st.store_id)
            AS BIGINT) AS crossover_orders,
       CAST(((2 * count(*) FILTER (WHERE o.store_id IS NOT NULL AND st.store_id IS NOT NULL
                                   AND o.store_id <> st.store_id) * 1000 + count(*)) // (2 * count(*))) / 10
            AS DECIMAL(38,1)) AS crossover_pct
FROM o JOIN staffs st ON o.staff_id = st.staff_id
       LEFT JOIN stores hs ON hs.store_id = st.store_id
GROUP BY st.staff_id, st.first_name, st.last_name, hs.store_name
ORDER BY crossover_orders DESC, st.staff_id
