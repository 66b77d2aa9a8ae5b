-- One curated row per order line.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT l.order_key, l.product_key, h.order_date, h.ship_country, c.category_name,
       CAST(l.revenue AS DOUBLE) AS revenue, l.loaded_at
FROM lines l
LEFT JOIN order_headers h ON h.order_id = l.order_key
LEFT JOIN products p ON p.product_id = l.product_key
LEFT JOIN categories c ON c.category_id = p.category_id
