-- Key texts that differ from the plain decimal text of their integer.
SELECT 'order_id' AS "column", order_id AS raw, CAST(order_id AS BIGINT) AS key, count(*) AS lines
FROM order_details
WHERE order_id <> CAST(CAST(order_id AS BIGINT) AS VARCHAR)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'product_id', product_id, CAST(product_id AS BIGINT), count(*)
FROM order_details
WHERE product_id <> CAST(CAST(product_id AS BIGINT) AS VARCHAR)
GROUP BY 1, 2, 3
