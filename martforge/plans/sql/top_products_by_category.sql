SELECT year, category_name, CAST(rank AS INTEGER) AS rank, product_id, sales_amount FROM (
  SELECT d.year, p.category_name, p.product_id, CAST(sum(f.sales_amount) AS DECIMAL(22,2)) AS sales_amount,
         row_number() OVER (PARTITION BY d.year, p.category_name ORDER BY sum(f.sales_amount) DESC, p.product_id) AS rank
  FROM fct_sales f JOIN dim_date d ON d.date_id = f.date_id JOIN dim_product p ON p.product_surr_id = f.product_surr_id
  GROUP BY d.year, p.category_name, p.product_id
  HAVING sum(f.sales_amount) IS NOT NULL)
WHERE rank <= 10
