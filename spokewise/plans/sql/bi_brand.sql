-- Dashboard extract: completed units and net revenue per brand.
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
       WHERE o.order_status = 4)
SELECT brand_name, CAST(sum(quantity) AS BIGINT) AS Units_Sold, CAST(sum(revenue) AS DECIMAL(38,4)) AS Net_Revenue
FROM cs GROUP BY brand_name ORDER BY Net_Revenue DESC
