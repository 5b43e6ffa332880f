SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_surr_id) AS active_customers, max(cohort_customers) AS cohort_customers,
       count(DISTINCT customer_surr_id) / CAST(max(cohort_customers) AS DOUBLE) AS retention,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount
FROM (SELECT customer_surr_id, sales_amount, CAST(date_trunc('month', strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS DATE) AS month
      FROM fct_sales) f
JOIN (SELECT customer_surr_id, cohort, count(*) OVER (PARTITION BY cohort) AS cohort_customers
      FROM (SELECT customer_surr_id, CAST(date_trunc('month', strptime(CAST(min(date_id) AS VARCHAR), '%Y%m%d')) AS DATE) AS cohort
            FROM fct_sales GROUP BY customer_surr_id)) c USING (customer_surr_id)
GROUP BY cohort, month
