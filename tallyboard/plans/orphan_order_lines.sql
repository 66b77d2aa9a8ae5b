-- Parsed order keys on lines without a header.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT order_key, count(*) AS n_lines, CAST(sum(revenue) AS DOUBLE) AS revenue, min(loaded_at) AS first_loaded_at
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_key)
GROUP BY order_key
