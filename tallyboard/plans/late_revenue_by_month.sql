-- Per order month: revenue and the part loaded after the month closed.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
pairs AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, l.revenue,
         l.loaded_at >= CAST(date_trunc('month', h.order_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS late
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  WHERE h.order_date IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month,
       coalesce(CAST(sum(revenue) AS DOUBLE), 0.0) AS revenue,
       coalesce(CAST(sum(revenue) FILTER (WHERE late) AS DOUBLE), 0.0) AS late_revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM pairs GROUP BY month ORDER BY 1
