-- Revenue in millions per category name, largest first, ties by name.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT c.category_name, CAST(round(CAST(sum(l.revenue) AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 1) AS DOUBLE) AS revenue_m
FROM lines l
JOIN products p ON p.product_id = l.product_key
JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
ORDER BY revenue_m DESC NULLS LAST, category_name
