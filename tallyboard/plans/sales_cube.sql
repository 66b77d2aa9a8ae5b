-- Figures for every subset of month, country and category; the total exists without sales too.
WITH pairs AS (
  SELECT strftime(h.order_date, '%Y-%m') AS month, h.ship_country, c.category_name, h.order_id,
         l.unit_price * l.quantity * (1 - l.discount) AS revenue
  FROM order_details l
  JOIN order_headers h ON h.order_id = CAST(l.order_id AS BIGINT)
  LEFT JOIN products p ON p.product_id = CAST(l.product_id AS BIGINT)
  LEFT JOIN categories c ON c.category_id = p.category_id
)
SELECT grouping(month) = 0 AS by_month, grouping(ship_country) = 0 AS by_country,
       grouping(category_name) = 0 AS by_category, month, ship_country, category_name,
       CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT ship_country) AS countries
FROM pairs
GROUP BY CUBE (month, ship_country, category_name)
