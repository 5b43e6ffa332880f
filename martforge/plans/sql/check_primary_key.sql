SELECT 'online' AS feed, row_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS contents FROM (SELECT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, count(*) AS copies FROM online_feed GROUP BY ALL) GROUP BY row_id HAVING row_id IS NULL OR sum(copies) > 1
UNION ALL SELECT 'offline' AS feed, row_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS contents FROM (SELECT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, channel, count(*) AS copies FROM offline_feed GROUP BY ALL) GROUP BY row_id HAVING row_id IS NULL OR sum(copies) > 1
