SELECT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, ta_insert_dt FROM online_staged
UNION ALL
SELECT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, TIMESTAMP '2026-11-09 02:15:00' FROM (SELECT DISTINCT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id FROM online_feed e WHERE e.row_id IS NULL OR e.row_id NOT IN (SELECT row_id FROM online_staged WHERE row_id IS NOT NULL))
