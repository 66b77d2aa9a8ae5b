-- Twelve-month trend per ship country with pairs in the window.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
bounds AS (
  SELECT CAST(date_trunc('month', current_date) - INTERVAL 11 MONTH AS DATE) AS first_month,
         CAST(date_trunc('month', current_date) AS DATE) AS last_month
),
months AS (
  SELECT CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds
),
pairs AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, h.ship_country, h.order_id, l.revenue
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key, bounds
  WHERE h.order_date >= CAST(first_month AS TIMESTAMP)
    AND h.order_date < CAST(last_month + INTERVAL 1 MONTH AS TIMESTAMP)
),
countries AS (SELECT DISTINCT ship_country FROM pairs),
cells AS (
  SELECT month, ship_country, sum(revenue) AS s, count(DISTINCT order_id) AS c
  FROM pairs GROUP BY month, ship_country
)
SELECT strftime(m.month, '%Y-%m') AS month, k.ship_country,
       coalesce(CAST(round(CAST(x.s AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DOUBLE), 0.0) AS revenue_m,
       coalesce(x.c, 0) AS orders
FROM months m CROSS JOIN countries k
LEFT JOIN cells x ON x.month = m.month AND x.ship_country IS NOT DISTINCT FROM k.ship_country
