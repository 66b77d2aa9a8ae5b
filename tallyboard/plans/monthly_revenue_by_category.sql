-- Twelve-month trend per category name, every month and name.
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
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, c.category_name, l.revenue
  FROM lines l
  JOIN order_headers h ON h.order_id = l.order_key
  JOIN products p ON p.product_id = l.product_key
  JOIN categories c ON c.category_id = p.category_id, bounds
  WHERE h.order_date >= CAST(first_month AS TIMESTAMP)
    AND h.order_date < CAST(last_month + INTERVAL 1 MONTH AS TIMESTAMP)
),
names AS (SELECT DISTINCT category_name FROM categories),
cells AS (SELECT month, category_name, sum(revenue) AS s FROM pairs GROUP BY 1, 2)
SELECT strftime(m.month, '%Y-%m') AS month, n.category_name,
       coalesce(CAST(round(CAST(x.s AS DECIMAL(30,5)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DOUBLE), 0.0) AS revenue_m
FROM months m CROSS JOIN names n
LEFT JOIN cells x ON x.month = m.month AND x.category_name = n.category_name
