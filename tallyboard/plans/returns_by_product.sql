-- Returned lines and units, sold units, returned revenue and return rate per product key.
WITH lines AS (
  SELECT CAST(product_id AS BIGINT) AS product_key, quantity,
         unit_price * quantity * (1 - discount) AS revenue
  FROM order_details
),
per AS (
  SELECT product_key,
         count(*) FILTER (WHERE quantity < 0) AS returned_lines,
         CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
         sum(revenue) FILTER (WHERE quantity < 0) AS returned_revenue
  FROM lines GROUP BY product_key
)
SELECT per.product_key, p.product_name, returned_lines, returned_units, sold_units,
       CAST(returned_revenue AS DOUBLE) AS returned_revenue,
       CASE WHEN sold_units > 0
            THEN ((2 * CAST(returned_units AS HUGEINT) * 10000 + sold_units) // (2 * sold_units)) / 10000.0 END
         AS return_rate
FROM per LEFT JOIN products p ON p.product_id = per.product_key
