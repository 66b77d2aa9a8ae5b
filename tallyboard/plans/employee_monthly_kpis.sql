-- Headline figures per employee and order month.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key, unit_price * quantity * (1 - discount) AS revenue
  FROM order_details
),
agg AS (
  SELECT h.employee_id, CAST(date_trunc('month', h.order_date) AS DATE) AS month,
         sum(l.revenue) AS s, count(DISTINCT h.order_id) AS c, count(DISTINCT h.ship_country) AS countries
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  WHERE h.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT employee_id, strftime(month, '%Y-%m') AS month, CAST(round(s, 0) AS DOUBLE) AS revenue, c AS orders,
       CASE WHEN c = 0 OR s IS NULL THEN NULL
       ELSE sign(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT)
            * ((2 * abs(replace(CAST(s AS VARCHAR), '.', '')::HUGEINT) + 1000 * c) // (2000 * c)) / 100.0 END
         AS avg_order_value,
       countries
FROM agg
