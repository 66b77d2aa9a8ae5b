-- The whole dashboard as one display table: tiles, monthly points, category bars.
SELECT 'kpi' AS panel, position, label, value FROM (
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
),
k AS (
SELECT CAST(round(s, 0) AS DOUBLE) AS total_revenue,
       c AS total_orders,
       CASE WHEN c = 0 OR s IS NULL THEN NULL
       ELSE sign(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) * ((2 * abs(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) + 1000 * c) // (2000 * c)) / 100.0 END AS avg_order_value,
       countries
FROM agg
)
SELECT 1 AS position, 'Total Revenue' AS label, '$' || CASE WHEN CAST(coalesce(total_revenue, 0) AS DECIMAL(28,10)) >= 1000000 THEN CAST(CAST(round(CAST(coalesce(total_revenue, 0) AS DECIMAL(28,10)) * CAST(0.000001 AS DECIMAL(7,6)), 1) AS DECIMAL(28,1)) AS VARCHAR) || 'M'
            WHEN CAST(coalesce(total_revenue, 0) AS DECIMAL(28,10)) >= 1000 THEN CAST(CAST(round(CAST(coalesce(total_revenue, 0) AS DECIMAL(28,10)) * CAST(0.001 AS DECIMAL(4,3)), 0) AS DECIMAL(28,0)) AS VARCHAR) || 'K'
            ELSE regexp_replace(CAST(CAST(coalesce(total_revenue, 0) AS DECIMAL(28,10)) AS VARCHAR), '\.?0+$', '') END AS value FROM k
UNION ALL SELECT 2, 'Total Orders', format('{:,}', coalesce(total_orders, 0)) FROM k
UNION ALL SELECT 3, 'Avg Order Value', '$' || CASE WHEN CAST(coalesce(avg_order_value, 0) AS DECIMAL(28,10)) >= 1000000 THEN CAST(CAST(round(CAST(coalesce(avg_order_value, 0) AS DECIMAL(28,10)) * CAST(0.000001 AS DECIMAL(7,6)), 1) AS DECIMAL(28,1)) AS VARCHAR) || 'M'
            WHEN CAST(coalesce(avg_order_value, 0) AS DECIMAL(28,10)) >= 1000 THEN CAST(CAST(round(CAST(coalesce(avg_order_value, 0) AS DECIMAL(28,10)) * CAST(0.001 AS DECIMAL(4,3)), 0) AS DECIMAL(28,0)) AS VARCHAR) || 'K'
            ELSE regexp_replace(CAST(CAST(coalesce(avg_order_value, 0) AS DECIMAL(28,10)) AS VARCHAR), '\.?0+$', '') END FROM k
UNION ALL SELECT 4, 'Countries', CAST(coalesce(countries, 0) AS VARCHAR) FROM k
)
UNION ALL
SELECT 'monthly', position, label, tooltip FROM (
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
by_month AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, sum(l.revenue) AS s
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  WHERE h.order_date IS NOT NULL
  GROUP BY 1
),
series AS (
SELECT strftime(m.month, '%Y-%m') AS month,
       strftime(m.month, '%b %Y') AS label,
       coalesce(CAST(round(CAST(b.s AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DOUBLE), 0.0) AS revenue_m
FROM months m LEFT JOIN by_month b ON b.month = m.month
)
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, label,
       coalesce(revenue_m, 0.0) AS revenue,
       '$' || CAST(CAST(round(CAST(revenue_m AS DECIMAL(28,10)), 2) AS DECIMAL(28,2)) AS VARCHAR) || 'M' AS tooltip,
       '$' || regexp_replace(CAST(CAST(revenue_m AS DECIMAL(28,10)) AS VARCHAR), '\.?0+$', '') || 'M' AS axis
FROM series
)
UNION ALL
SELECT 'category', position, name, tooltip FROM (
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
bars AS (
SELECT c.category_name, CAST(round(CAST(sum(l.revenue) AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 1) AS DOUBLE) AS revenue_m
FROM lines l
JOIN products p ON p.product_id = l.product_key
JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
)
SELECT CAST(row_number() OVER (ORDER BY revenue_m DESC NULLS LAST, category_name) AS INTEGER) AS position,
       coalesce(category_name, 'null') AS name,
       coalesce(revenue_m, 0.0) AS revenue,
       '$' || CAST(CAST(round(CAST(coalesce(revenue_m, 0) AS DECIMAL(28,10)), 1) AS DECIMAL(28,1)) AS VARCHAR) || 'M' AS tooltip
FROM bars
)
