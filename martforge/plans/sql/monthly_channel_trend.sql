SELECT m.channel, m.month, m.sales_amount, p.sales_amount AS prev_sales_amount,
       CASE WHEN p.sales_amount IS NULL OR p.sales_amount = 0 OR m.sales_amount IS NULL THEN NULL
            ELSE CAST(m.sales_amount - p.sales_amount AS DOUBLE) / CAST(p.sales_amount AS DOUBLE) END AS change
FROM (SELECT channel, make_date(CAST(date_id // 10000 AS INTEGER), CAST((date_id // 100) % 100 AS INTEGER), 1) AS month, CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount FROM fct_sales GROUP BY ALL) m
LEFT JOIN (SELECT channel, make_date(CAST(date_id // 10000 AS INTEGER), CAST((date_id // 100) % 100 AS INTEGER), 1) AS month, CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount FROM fct_sales GROUP BY ALL) p
  ON p.channel = m.channel AND p.month = m.month - INTERVAL 1 MONTH
