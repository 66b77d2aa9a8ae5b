-- Freight against net revenue per ship country, over orders with lines.
WITH lines AS (
  SELECT CAST(order_id AS BIGINT) AS order_key, unit_price * quantity * (1 - discount) AS revenue
  FROM order_details
),
per_order AS (
  SELECT h.order_id, h.ship_country, h.freight, sum(l.revenue) AS revenue
  FROM lines l JOIN order_headers h ON h.order_id = l.order_key
  GROUP BY h.order_id, h.ship_country, h.freight
),
agg AS (
  SELECT ship_country, count(*) AS orders, sum(freight) AS f, sum(revenue) AS r
  FROM per_order GROUP BY ship_country
),
units AS (
  SELECT *, replace(CAST(CAST(f AS DECIMAL(20,2)) AS VARCHAR), '.', '')::HUGEINT AS f2,
            replace(CAST(CAST(r AS DECIMAL(30,5)) AS VARCHAR), '.', '')::HUGEINT AS r5
  FROM agg
)
SELECT ship_country, orders, CAST(f AS DOUBLE) AS freight, CAST(round(r, 0) AS DOUBLE) AS revenue,
       CASE WHEN r IS NULL OR r5 = 0 OR f IS NULL THEN NULL
            ELSE sign(f2) * sign(r5) * ((2 * abs(f2) * 10000000 + abs(r5)) // (2 * abs(r5))) / 100.0 END
         AS freight_pct
FROM units
ORDER BY freight_pct DESC NULLS LAST, ship_country ASC NULLS LAST
