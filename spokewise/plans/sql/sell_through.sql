-- The 25 stocked products with the highest sold-to-stock ratio, sales counted once per stock row.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     k AS (SELECT DISTINCT * FROM stocks),
     st AS (SELECT product_id, sum(quantity) AS total_stock, count(*) AS rows_n FROM k GROUP BY product_id),
     so AS (SELECT product_id, sum(quantity) AS sold FROM l GROUP BY product_id),
     j AS (
       SELECT p.product_id, p.product_name, b.brand_name, st.total_stock,
              CAST(coalesce(so.sold, 0) * st.rows_n AS BIGINT) AS units_sold_total
       FROM st JOIN products p ON st.product_id = p.product_id
               JOIN brands b ON p.brand_id = b.brand_id
               LEFT JOIN so ON so.product_id = st.product_id),
     r AS (
       SELECT *, CAST(CASE WHEN total_stock <> 0 THEN sign(units_sold_total) * sign(total_stock)
                   * ((2 * abs(units_sold_total) * 100 + abs(total_stock)) // (2 * abs(total_stock))) / 100 END
                   AS DECIMAL(38,2)) AS sell_through_ratio
       FROM j)
SELECT product_name, brand_name, CAST(total_stock AS BIGINT) AS total_stock, units_sold_total, sell_through_ratio
FROM r
ORDER BY sell_through_ratio DESC NULLS LAST, product_id
LIMIT 25
