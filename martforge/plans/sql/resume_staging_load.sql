SELECT 'online' AS feed, (SELECT count(*) FROM (SELECT DISTINCT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id FROM online_feed e WHERE e.row_id IS NULL OR e.row_id NOT IN (SELECT row_id FROM online_staged WHERE row_id IS NOT NULL))) AS rows_added
UNION ALL SELECT 'offline', (SELECT count(*) FROM (SELECT DISTINCT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, channel FROM offline_feed e WHERE e.row_id IS NULL OR e.row_id NOT IN (SELECT row_id FROM offline_staged WHERE row_id IS NOT NULL)))
