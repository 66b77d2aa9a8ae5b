-- Orders, shipped, unshipped and average whole days to ship per order month.
WITH agg AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         count(*) AS orders,
         count(shipped_date) AS shipped,
         sum(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE))) AS days
  FROM order_headers
  WHERE order_date IS NOT NULL
  GROUP BY 1
)
SELECT strftime(month, '%Y-%m') AS month, orders, shipped, orders - shipped AS unshipped,
       CASE WHEN shipped = 0 OR days IS NULL THEN NULL
       ELSE sign(days) * ((2 * abs(CAST(days AS HUGEINT) * 100000) + 1000 * shipped) // (2000 * shipped)) / 100.0 END
         AS avg_days_to_ship
FROM agg
ORDER BY 1
