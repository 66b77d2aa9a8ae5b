-- Line rows that occur more than once, with their copy count.
SELECT order_id, product_id, unit_price, quantity, discount, loaded_at, count(*) AS copies
FROM order_details
GROUP BY ALL
HAVING count(*) > 1
