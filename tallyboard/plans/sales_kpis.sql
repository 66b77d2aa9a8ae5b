-- Headline figures over all time: lines paired with their header.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
pairs AS (
  SELECT h.order_id, h.ship_country, l.revenue
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  
),
agg AS (
  SELECT sum(revenue) AS s, count(DISTINCT order_id) AS c,
         count(DISTINCT ship_country) AS countries
  FROM pairs
)
SELECT CAST(round(s, 0) AS DOUBLE) AS total_revenue,
       c AS total_orders,
       CASE WHEN c = 0 OR s IS NULL THEN NULL
       ELSE sign(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) * ((2 * abs(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) + 1000 * c) // (2000 * c)) / 100.0 END AS avg_order_value,
       countries
FROM agg
