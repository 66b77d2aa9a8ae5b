-- Headers that no line refers to.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT h.order_id, h.order_date, h.ship_country
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_key = h.order_id)
