-- The four headline tiles as display text.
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
