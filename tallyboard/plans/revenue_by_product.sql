-- Revenue, units and share per product key on any line, dense-ranked.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key,
         CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue,
         quantity,
         loaded_at
  FROM order_details
),
per AS (
  SELECT product_key, count(*) AS n_lines, sum(quantity) AS units, sum(revenue) AS s
  FROM lines GROUP BY product_key
),
total AS (SELECT sum(s) AS t FROM per)
SELECT per.product_key, p.product_name, per.n_lines, CAST(per.units AS BIGINT) AS units,
       CAST(per.s AS DOUBLE) AS revenue,
       CAST(per.s AS DOUBLE) / CAST(total.t AS DOUBLE) AS share,
       CAST(dense_rank() OVER (ORDER BY per.s DESC NULLS LAST) AS INTEGER) AS rank
FROM per CROSS JOIN total
LEFT JOIN products p ON p.product_id = per.product_key
