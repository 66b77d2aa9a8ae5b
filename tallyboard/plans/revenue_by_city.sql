-- Headline figures per ship country and city.
WITH pairs AS (
  SELECT h.ship_country, h.ship_city, h.order_id, l.unit_price * l.quantity * (1 - l.discount) AS revenue
  FROM order_details l JOIN order_headers h ON h.order_id = CAST(l.order_id AS BIGINT)
),
figures AS (  -- units: revenue in whole 0.00001, so that halves are exact
  SELECT ship_country, ship_city, sum(revenue) AS s, CAST(sum(revenue) * 100000 AS HUGEINT) AS units,
         count(DISTINCT order_id) AS orders
  FROM pairs GROUP BY ALL
)
SELECT ship_country, ship_city, CAST(round(s, 0) AS DOUBLE) AS revenue, orders,
       sign(units) * ((2 * abs(units) + 1000 * orders) // (2000 * orders)) / 100.0 AS avg_order_value
FROM figures
