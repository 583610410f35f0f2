-- Histogram of customer lifetime value in 40 equal-width bins.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM order_headers),
     c AS (SELECT DISTINCT * FROM customers),
     cs AS (
       SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.required_date, o.shipped_date,
              o.store_id, o.staff_id, l.item_id, l.product_id, l.quantity, l.list_price, l.discount,
              l.list_price * l.quantity * (1 - l.discount) AS revenue,
              c.first_name || ' ' || c.last_name AS customer_name, c.city AS customer_city, c.state AS customer_state,
              s.store_name, s.city AS store_city, s.state AS store_state,
              st.first_name || ' ' || st.last_name AS staff_name,
              p.product_name, p.brand_id, p.category_id, p.model_year, b.brand_name, g.category_name
       FROM l JOIN o ON l.order_id = o.order_id
              JOIN c ON o.customer_id = c.customer_id
              JOIN stores s ON o.store_id = s.store_id
              JOIN staffs st ON o.staff_id = st.staff_id
              JOIN products p ON l.product_id = p.product_id
              JOIN brands b ON p.brand_id = b.brand_id
              JOIN categories g ON p.category_id = g.category_id
       WHERE o.order_status = 4),
     v AS (SELECT CAST(sum(revenue) AS DOUBLE) AS x
           FROM cs WHERE customer_name IS NOT NULL AND customer_city IS NOT NULL AND customer_state IS NOT NULL
           GROUP BY customer_id, customer_name, customer_city, customer_state),
     r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v WHERE x IS NOT NULL),
     w AS (SELECT lo, hi, (hi - lo) / 40 AS width FROM r WHERE lo IS NOT NULL),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(40)),
     k AS (SELECT least(CAST(floor((x - lo) / width) AS INTEGER), 39) AS bin, count(*) AS n FROM v, w WHERE x IS NOT NULL GROUP BY 1)
SELECT b.bin, w.lo + b.bin * w.width AS lower, w.lo + (b.bin + 1) * w.width AS upper, CAST(coalesce(k.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN w LEFT JOIN k ON k.bin = b.bin ORDER BY b.bin
