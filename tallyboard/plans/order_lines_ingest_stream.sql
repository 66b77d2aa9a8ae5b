-- The landed line table: input columns plus parsed keys.
SELECT *, CAST(order_id AS BIGINT) AS order_key, CAST(product_id AS BIGINT) AS product_key
FROM order_details
