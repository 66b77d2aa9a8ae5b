-- Revenue in millions for the twelve months up to today, empty months 0.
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
)
SELECT strftime(m.month, '%Y-%m') AS month,
       strftime(m.month, '%b %Y') AS label,
       coalesce(CAST(round(CAST(b.s AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DOUBLE), 0.0) AS revenue_m
FROM months m LEFT JOIN by_month b ON b.month = m.month
ORDER BY 1
