-- Per order with lines: date, country, line count, unrounded revenue.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
)
SELECT h.order_id, h.order_date, h.ship_country, count(*) AS n_lines, CAST(sum(l.revenue) AS DOUBLE) AS revenue
FROM lines l JOIN order_headers h ON h.order_id = l.order_key
GROUP BY h.order_id, h.order_date, h.ship_country
