-- Headline figures per calendar month, earliest to latest paired month, no gaps.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
pairs AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, h.order_id, h.ship_country, l.revenue
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  WHERE h.order_date IS NOT NULL
),
agg AS (
  SELECT month, sum(revenue) AS s, count(DISTINCT order_id) AS c, count(DISTINCT ship_country) AS countries
  FROM pairs GROUP BY month
),
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM agg HAVING count(*) > 0
)
SELECT strftime(m.month, '%Y-%m') AS month,
       coalesce(CAST(round(a.s, 0) AS DOUBLE), 0.0) AS revenue,
       coalesce(a.c, 0) AS orders,
       CASE WHEN a.c IS NULL OR a.c = 0 OR a.s IS NULL THEN NULL
       ELSE sign(replace(CAST(a.s AS VARCHAR), '.', '')::HUGEINT) * ((2 * abs(replace(CAST(a.s AS VARCHAR), '.', '')::HUGEINT) + 1000 * a.c) // (2000 * a.c)) / 100.0 END AS avg_order_value,
       coalesce(a.countries, 0) AS countries
FROM months m LEFT JOIN agg a ON a.month = m.month
ORDER BY 1
