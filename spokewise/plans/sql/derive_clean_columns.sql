-- Distinct order lines with their exact, unrounded revenue.
SELECT DISTINCT order_id, item_id, product_id, quantity, list_price, discount,
       CAST(list_price * quantity * (1 - discount) AS DECIMAL(27,4)) AS revenue
FROM order_lines
