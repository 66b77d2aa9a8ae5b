-- Product keys whose lines have no known category, and why.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
per AS (SELECT product_key, count(*) AS n_lines, sum(revenue) AS s FROM lines GROUP BY product_key),
status AS (
  SELECT per.*, p.product_id IS NOT NULL AS known, p.category_id,
         c.category_id IS NOT NULL AS has_category
  FROM per
  LEFT JOIN products p ON p.product_id = per.product_key
  LEFT JOIN categories c ON c.category_id = p.category_id
)
SELECT product_key,
       CASE WHEN NOT known THEN 'unknown_product'
            WHEN category_id IS NULL THEN 'no_category'
            ELSE 'unknown_category' END AS reason,
       n_lines, CAST(s AS DOUBLE) AS revenue
FROM status
WHERE NOT (known AND has_category)
