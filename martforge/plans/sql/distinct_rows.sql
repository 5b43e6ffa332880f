SELECT 'online' AS feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, CAST(NULL AS VARCHAR) AS store_type, CAST(NULL AS VARCHAR) AS store_id, CAST(NULL AS VARCHAR) AS store_address, CAST(NULL AS VARCHAR) AS store_phone, CAST(NULL AS VARCHAR) AS store_city, CAST(NULL AS VARCHAR) AS store_state, CAST(NULL AS VARCHAR) AS store_country, CAST(NULL AS VARCHAR) AS cashier_id, CAST(NULL AS VARCHAR) AS cashier_first_name, CAST(NULL AS VARCHAR) AS cashier_last_name, CAST(NULL AS VARCHAR) AS cashier_email, CAST(NULL AS VARCHAR) AS cashier_phone, count(*) AS copies FROM online_feed GROUP BY ALL
UNION ALL SELECT 'offline' AS feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, CAST(NULL AS VARCHAR) AS device_type, CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS session_id, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, count(*) AS copies FROM offline_feed GROUP BY ALL
