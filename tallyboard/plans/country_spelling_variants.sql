-- Stored country texts sharing a trimmed, lower-cased form with another text.
WITH per AS (
  SELECT ship_country, lower(regexp_replace(ship_country, '^\s+|\s+$', '', 'g')) AS normal,
         count(*) AS orders
  FROM order_headers WHERE ship_country IS NOT NULL GROUP BY ship_country
)
SELECT ship_country, normal, orders
FROM per
WHERE normal IN (SELECT normal FROM per GROUP BY normal HAVING count(*) > 1)
