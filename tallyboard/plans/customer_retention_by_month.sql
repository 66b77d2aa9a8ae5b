-- Monthly customer cohorts: customers of each first-order month active in later months.
WITH keys AS (SELECT DISTINCT CAST(order_id AS BIGINT) AS order_key FROM order_details),
active AS (
  SELECT DISTINCT customer_code, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM order_headers h
  WHERE order_date IS NOT NULL AND customer_code IS NOT NULL
    AND EXISTS (SELECT 1 FROM keys k WHERE k.order_key = h.order_id)
),
cohorts AS (SELECT customer_code, min(month) AS cohort FROM active GROUP BY 1),
sized AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT strftime(c.cohort, '%Y-%m') AS cohort, strftime(a.month, '%Y-%m') AS month,
       CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_code) JOIN sized s ON s.cohort = c.cohort
GROUP BY c.cohort, a.month
