SELECT store_id, make_date(CAST(date_id // 10000 AS INTEGER), CAST((date_id // 100) % 100 AS INTEGER), 1) AS month, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fct_sales WHERE channel = 'Offline' GROUP BY ALL
