SELECT f.customer_surr_id, c.customer_id, count(DISTINCT f.order_id) AS orders, count(*) AS lines,
       CAST(sum(f.sales_amount) AS DECIMAL(22,2)) AS sales_amount, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       min(d.full_date) AS first_order, max(d.full_date) AS last_order
FROM fct_sales f JOIN dim_customer c ON c.customer_surr_id = f.customer_surr_id JOIN dim_date d ON d.date_id = f.date_id
GROUP BY f.customer_surr_id, c.customer_id
