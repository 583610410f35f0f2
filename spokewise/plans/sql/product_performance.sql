-- One row per product: units and revenue sold, stock, stores carrying it and true sell-through.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     k AS (SELECT DISTINCT * FROM stocks),
     sold AS (SELECT product_id, sum(quantity) AS units, sum(list_price * quantity * (1 - discount)) AS net
              FROM l GROUP BY product_id),
     st AS (SELECT product_id, sum(quantity) AS units, count(*) AS n FROM k GROUP BY product_id),
     j AS (
       SELECT p.product_id, p.product_name, CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold,
              CAST(coalesce(sold.net, 0) AS DECIMAL(38,4)) AS net_revenue,
              CAST(coalesce(st.units, 0) AS BIGINT) AS stock_units, CAST(coalesce(st.n, 0) AS BIGINT) AS stores_carrying
       FROM products p LEFT JOIN sold ON sold.product_id = p.product_id LEFT JOIN st ON st.product_id = p.product_id)
SELECT *, CAST(CASE WHEN stock_units <> 0 THEN sign(units_sold) * sign(stock_units)
            * ((2 * abs(units_sold) * 100 + abs(stock_units)) // (2 * abs(stock_units))) / 100 END AS DECIMAL(38,2)) AS sell_through_ratio
FROM j
