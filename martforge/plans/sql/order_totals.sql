SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost,
       count(DISTINCT channel) AS channels, min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM fct_sales GROUP BY order_id
