-- Population z-scores of orders, lifetime value and lifespan per completed-order customer.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers),
     cs AS (
       SELECT o.order_id, o.order_date, o.customer_id,
              c.first_name || ' ' || c.last_name AS customer_name, c.city AS customer_city, c.state AS customer_state,
              l.list_price * l.quantity * (1 - l.discount) AS revenue
       FROM l JOIN o ON l.order_id = o.order_id
              JOIN c ON o.customer_id = c.customer_id
              JOIN stores s ON o.store_id = s.store_id
              JOIN staffs st ON o.staff_id = st.staff_id
              JOIN products p ON l.product_id = p.product_id
              JOIN brands b ON p.brand_id = b.brand_id
              JOIN categories g ON p.category_id = g.category_id
       WHERE o.order_status = 4),
     v AS (
       SELECT customer_id,
              CAST(count(DISTINCT order_id) AS DOUBLE) AS x1,
              coalesce(CAST(sum(revenue) AS DOUBLE), 0) AS x2,
              coalesce(CAST(max(order_date) - min(order_date) AS DOUBLE), 0) AS x3
       FROM cs WHERE customer_name IS NOT NULL AND customer_city IS NOT NULL AND customer_state IS NOT NULL
       GROUP BY customer_id, customer_name, customer_city, customer_state),
     m AS (SELECT avg(x1) a1, stddev_pop(x1) s1, avg(x2) a2, stddev_pop(x2) s2, avg(x3) a3, stddev_pop(x3) s3 FROM v)
SELECT customer_id,
       CASE WHEN s1 > 0 THEN (x1 - a1) / s1 ELSE 0 END AS z_orders,
       CASE WHEN s2 > 0 THEN (x2 - a2) / s2 ELSE 0 END AS z_value,
       CASE WHEN s3 > 0 THEN (x3 - a3) / s3 ELSE 0 END AS z_lifespan
FROM v, m
