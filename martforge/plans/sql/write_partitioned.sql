SELECT date_id // 10000 AS sales_year, count(*) AS row_count FROM fct_sales GROUP BY ALL
