SELECT d.year, f.channel, p.category_name, count(*) AS fact_rows,
       CAST(sum(f.sales_amount) AS DECIMAL(22,2)) AS sales_amount, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       CAST(sum(f.total_cost) AS DECIMAL(22,2)) AS total_cost
FROM fct_sales f JOIN dim_date d ON d.date_id = f.date_id JOIN dim_product p ON p.product_surr_id = f.product_surr_id
GROUP BY ALL
