-- Every calendar month from the earliest to the latest order month.
SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(order_date)) AS DATE),
                                   CAST(date_trunc('month', max(order_date)) AS DATE),
                                   INTERVAL 1 MONTH)) AS DATE) AS month
FROM order_headers
HAVING min(order_date) IS NOT NULL
