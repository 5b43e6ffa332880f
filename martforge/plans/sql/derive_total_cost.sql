SELECT src_no, sales, profit, shipping_cost,
       CAST(shipping_cost + (sales - profit) AS DECIMAL(12,2)) AS total_cost FROM conformed
