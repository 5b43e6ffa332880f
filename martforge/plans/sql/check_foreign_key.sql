SELECT 'date_id' AS column_name, CAST(f.date_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.date_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id) GROUP BY f.date_id
UNION ALL SELECT 'customer_surr_id' AS column_name, CAST(f.customer_surr_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.customer_surr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_surr_id = f.customer_surr_id) GROUP BY f.customer_surr_id
UNION ALL SELECT 'product_surr_id' AS column_name, CAST(f.product_surr_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.product_surr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_surr_id = f.product_surr_id) GROUP BY f.product_surr_id
UNION ALL SELECT 'geography_id' AS column_name, CAST(f.geography_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.geography_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_geography d WHERE d.geography_id = f.geography_id) GROUP BY f.geography_id
UNION ALL SELECT 'store_id' AS column_name, CAST(f.store_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id) GROUP BY f.store_id
UNION ALL SELECT 'cashier_id' AS column_name, CAST(f.cashier_id AS VARCHAR) AS key_value, count(*) AS rows FROM fct_sales f WHERE f.cashier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_cashier d WHERE d.cashier_id = f.cashier_id) GROUP BY f.cashier_id
