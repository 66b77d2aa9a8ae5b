-- Revenue before and after discount per category name, and the discount share.
WITH lines AS (
  SELECT CAST(product_id AS BIGINT) AS product_key,
         unit_price * quantity AS gross,
         unit_price * quantity * (1 - discount) AS net
  FROM order_details
  WHERE unit_price IS NOT NULL AND discount IS NOT NULL
),
agg AS (
  SELECT c.category_name, sum(l.gross) AS g, sum(l.net) AS n
  FROM lines l
  JOIN products p ON p.product_id = l.product_key
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY 1
),
units AS (
  SELECT *, replace(CAST(CAST(g AS DECIMAL(30,5)) AS VARCHAR), '.', '')::HUGEINT AS g5,
            replace(CAST(CAST(n AS DECIMAL(30,5)) AS VARCHAR), '.', '')::HUGEINT AS n5
  FROM agg
)
SELECT category_name, CAST(round(g, 0) AS DOUBLE) AS gross_revenue, CAST(round(n, 0) AS DOUBLE) AS net_revenue,
       CASE WHEN g5 = 0 THEN NULL
            ELSE sign(g5 - n5) * sign(g5) * ((2 * abs(g5 - n5) * 10000 + abs(g5)) // (2 * abs(g5))) / 100.0 END
         AS discount_pct
FROM units
