SELECT src_no, feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, ta_insert_dt FROM conformed
