-- Every line's parsed keys and revenue.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT order_key, product_key, CAST(revenue AS DOUBLE) AS revenue FROM lines
