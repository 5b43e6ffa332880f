SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM dim_geography)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM dim_store)
UNION ALL SELECT 'dim_cashier', (SELECT count(*) FROM dim_cashier)
UNION ALL SELECT 'fct_sales', (SELECT count(*) FROM fct_sales)
UNION ALL SELECT 'rejects', (SELECT count(*) FROM reasoned WHERE reject_reason IS NOT NULL)
