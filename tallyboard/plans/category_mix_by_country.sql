-- Revenue and share of each category name within each ship country.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key, CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity * (1 - discount) AS revenue
  FROM order_details
),
cells AS (
  SELECT h.ship_country, c.category_name, sum(l.revenue) AS r
  FROM lines l
  JOIN order_headers h ON h.order_id = l.order_key
  JOIN products p ON p.product_id = l.product_key
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY 1, 2
),
units AS (
  SELECT *, replace(CAST(CAST(r AS DECIMAL(30,5)) AS VARCHAR), '.', '')::HUGEINT AS c5,
            replace(CAST(CAST(sum(r) OVER (PARTITION BY ship_country) AS DECIMAL(30,5)) AS VARCHAR), '.', '')::HUGEINT AS t5
  FROM cells
)
SELECT ship_country, category_name, CAST(round(r, 0) AS DOUBLE) AS revenue,
       CASE WHEN r IS NULL OR t5 IS NULL OR t5 = 0 THEN NULL
            ELSE sign(c5) * sign(t5) * ((2 * abs(c5) * 10000 + abs(t5)) // (2 * abs(t5))) / 100.0 END
         AS share_pct
FROM units
