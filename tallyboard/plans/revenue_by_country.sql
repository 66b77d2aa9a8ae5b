-- Headline figures per ship country.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
agg AS (
  SELECT h.ship_country, sum(l.revenue) AS s, count(DISTINCT h.order_id) AS c
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  GROUP BY h.ship_country
)
SELECT ship_country, CAST(round(s, 0) AS DOUBLE) AS revenue, c AS orders,
       CASE WHEN c = 0 OR s IS NULL THEN NULL
       ELSE sign(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) * ((2 * abs(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) + 1000 * c) // (2000 * c)) / 100.0 END AS avg_order_value
FROM agg
ORDER BY revenue DESC NULLS LAST, ship_country ASC NULLS LAST
