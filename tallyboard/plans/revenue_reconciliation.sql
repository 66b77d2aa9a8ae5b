-- Revenue of all lines, lines with a header, lines with a category; counts of the rest.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
flags AS (
  SELECT l.revenue,
         EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_key) AS has_order,
         EXISTS (SELECT 1 FROM products p JOIN categories c ON c.category_id = p.category_id
                 WHERE p.product_id = l.product_key) AS has_category
  FROM lines l
)
SELECT coalesce(CAST(sum(revenue) AS DOUBLE), 0.0) AS all_lines,
       coalesce(CAST(sum(revenue) FILTER (WHERE has_order) AS DOUBLE), 0.0) AS with_order,
       coalesce(CAST(sum(revenue) FILTER (WHERE has_category) AS DOUBLE), 0.0) AS with_category,
       count(*) FILTER (WHERE NOT has_order) AS orphan_lines,
       count(*) FILTER (WHERE NOT has_category) AS unknown_product_lines
FROM flags
