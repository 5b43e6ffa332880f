SELECT 'online' AS feed, e.row_id, r.ta_insert_dt AS staged_at,
       list_filter([CASE WHEN e.order_id IS DISTINCT FROM r.order_id THEN 'order_id' END, CASE WHEN e.order_date IS DISTINCT FROM r.order_date THEN 'order_date' END, CASE WHEN e.ship_date IS DISTINCT FROM r.ship_date THEN 'ship_date' END, CASE WHEN e.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END, CASE WHEN e.customer_first_name IS DISTINCT FROM r.customer_first_name THEN 'customer_first_name' END, CASE WHEN e.customer_last_name IS DISTINCT FROM r.customer_last_name THEN 'customer_last_name' END, CASE WHEN e.customer_phone IS DISTINCT FROM r.customer_phone THEN 'customer_phone' END, CASE WHEN e.customer_segment IS DISTINCT FROM r.customer_segment THEN 'customer_segment' END, CASE WHEN e.geo_postalcode IS DISTINCT FROM r.geo_postalcode THEN 'geo_postalcode' END, CASE WHEN e.geo_city IS DISTINCT FROM r.geo_city THEN 'geo_city' END, CASE WHEN e.geo_state IS DISTINCT FROM r.geo_state THEN 'geo_state' END, CASE WHEN e.geo_country IS DISTINCT FROM r.geo_country THEN 'geo_country' END, CASE WHEN e.geo_region IS DISTINCT FROM r.geo_region THEN 'geo_region' END, CASE WHEN e.geo_market IS DISTINCT FROM r.geo_market THEN 'geo_market' END, CASE WHEN e.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END, CASE WHEN e.category IS DISTINCT FROM r.category THEN 'category' END, CASE WHEN e.sub_category IS DISTINCT FROM r.sub_category THEN 'sub_category' END, CASE WHEN e.product_name IS DISTINCT FROM r.product_name THEN 'product_name' END, CASE WHEN e.product_supplier IS DISTINCT FROM r.product_supplier THEN 'product_supplier' END, CASE WHEN e.sales IS DISTINCT FROM r.sales THEN 'sales' END, CASE WHEN e.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END, CASE WHEN e.discount IS DISTINCT FROM r.discount THEN 'discount' END, CASE WHEN e.profit IS DISTINCT FROM r.profit THEN 'profit' END, CASE WHEN e.shipping_cost IS DISTINCT FROM r.shipping_cost THEN 'shipping_cost' END, CASE WHEN e.channel IS DISTINCT FROM r.channel THEN 'channel' END, CASE WHEN e.device_type IS DISTINCT FROM r.device_type THEN 'device_type' END, CASE WHEN e.payment_method IS DISTINCT FROM r.payment_method THEN 'payment_method' END, CASE WHEN e.session_id IS DISTINCT FROM r.session_id THEN 'session_id' END], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id FROM online_feed WHERE row_id IS NOT NULL) e
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ta_insert_dt ASC NULLS FIRST, order_id ASC NULLS FIRST, order_date ASC NULLS FIRST, ship_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_phone ASC NULLS FIRST, customer_segment ASC NULLS FIRST, geo_postalcode ASC NULLS FIRST, geo_city ASC NULLS FIRST, geo_state ASC NULLS FIRST, geo_country ASC NULLS FIRST, geo_region ASC NULLS FIRST, geo_market ASC NULLS FIRST, product_id ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST, product_name ASC NULLS FIRST, product_supplier ASC NULLS FIRST, sales ASC NULLS FIRST, quantity ASC NULLS FIRST, discount ASC NULLS FIRST, profit ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, channel ASC NULLS FIRST, device_type ASC NULLS FIRST, payment_method ASC NULLS FIRST, session_id ASC NULLS FIRST) AS rn
                     FROM online_staged WHERE row_id IS NOT NULL) WHERE rn = 1) r ON r.row_id = e.row_id
WHERE NOT EXISTS (SELECT 1 FROM online_staged s WHERE s.row_id IS NOT DISTINCT FROM e.row_id AND s.order_id IS NOT DISTINCT FROM e.order_id AND s.order_date IS NOT DISTINCT FROM e.order_date AND s.ship_date IS NOT DISTINCT FROM e.ship_date AND s.customer_id IS NOT DISTINCT FROM e.customer_id AND s.customer_first_name IS NOT DISTINCT FROM e.customer_first_name AND s.customer_last_name IS NOT DISTINCT FROM e.customer_last_name AND s.customer_phone IS NOT DISTINCT FROM e.customer_phone AND s.customer_segment IS NOT DISTINCT FROM e.customer_segment AND s.geo_postalcode IS NOT DISTINCT FROM e.geo_postalcode AND s.geo_city IS NOT DISTINCT FROM e.geo_city AND s.geo_state IS NOT DISTINCT FROM e.geo_state AND s.geo_country IS NOT DISTINCT FROM e.geo_country AND s.geo_region IS NOT DISTINCT FROM e.geo_region AND s.geo_market IS NOT DISTINCT FROM e.geo_market AND s.product_id IS NOT DISTINCT FROM e.product_id AND s.category IS NOT DISTINCT FROM e.category AND s.sub_category IS NOT DISTINCT FROM e.sub_category AND s.product_name IS NOT DISTINCT FROM e.product_name AND s.product_supplier IS NOT DISTINCT FROM e.product_supplier AND s.sales IS NOT DISTINCT FROM e.sales AND s.quantity IS NOT DISTINCT FROM e.quantity AND s.discount IS NOT DISTINCT FROM e.discount AND s.profit IS NOT DISTINCT FROM e.profit AND s.shipping_cost IS NOT DISTINCT FROM e.shipping_cost AND s.channel IS NOT DISTINCT FROM e.channel AND s.device_type IS NOT DISTINCT FROM e.device_type AND s.payment_method IS NOT DISTINCT FROM e.payment_method AND s.session_id IS NOT DISTINCT FROM e.session_id)
UNION ALL SELECT 'offline' AS feed, e.row_id, r.ta_insert_dt AS staged_at,
       list_filter([CASE WHEN e.order_id IS DISTINCT FROM r.order_id THEN 'order_id' END, CASE WHEN e.order_date IS DISTINCT FROM r.order_date THEN 'order_date' END, CASE WHEN e.ship_date IS DISTINCT FROM r.ship_date THEN 'ship_date' END, CASE WHEN e.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END, CASE WHEN e.customer_first_name IS DISTINCT FROM r.customer_first_name THEN 'customer_first_name' END, CASE WHEN e.customer_last_name IS DISTINCT FROM r.customer_last_name THEN 'customer_last_name' END, CASE WHEN e.customer_phone IS DISTINCT FROM r.customer_phone THEN 'customer_phone' END, CASE WHEN e.customer_segment IS DISTINCT FROM r.customer_segment THEN 'customer_segment' END, CASE WHEN e.geo_postalcode IS DISTINCT FROM r.geo_postalcode THEN 'geo_postalcode' END, CASE WHEN e.geo_city IS DISTINCT FROM r.geo_city THEN 'geo_city' END, CASE WHEN e.geo_state IS DISTINCT FROM r.geo_state THEN 'geo_state' END, CASE WHEN e.geo_country IS DISTINCT FROM r.geo_country THEN 'geo_country' END, CASE WHEN e.geo_region IS DISTINCT FROM r.geo_region THEN 'geo_region' END, CASE WHEN e.geo_market IS DISTINCT FROM r.geo_market THEN 'geo_market' END, CASE WHEN e.store_type IS DISTINCT FROM r.store_type THEN 'store_type' END, CASE WHEN e.store_id IS DISTINCT FROM r.store_id THEN 'store_id' END, CASE WHEN e.store_address IS DISTINCT FROM r.store_address THEN 'store_address' END, CASE WHEN e.store_phone IS DISTINCT FROM r.store_phone THEN 'store_phone' END, CASE WHEN e.store_city IS DISTINCT FROM r.store_city THEN 'store_city' END, CASE WHEN e.store_state IS DISTINCT FROM r.store_state THEN 'store_state' END, CASE WHEN e.store_country IS DISTINCT FROM r.store_country THEN 'store_country' END, CASE WHEN e.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END, CASE WHEN e.category IS DISTINCT FROM r.category THEN 'category' END, CASE WHEN e.sub_category IS DISTINCT FROM r.sub_category THEN 'sub_category' END, CASE WHEN e.product_name IS DISTINCT FROM r.product_name THEN 'product_name' END, CASE WHEN e.product_supplier IS DISTINCT FROM r.product_supplier THEN 'product_supplier' END, CASE WHEN e.sales IS DISTINCT FROM r.sales THEN 'sales' END, CASE WHEN e.quantity IS DISTINCT FROM r.quantity THEN 'quantity' END, CASE WHEN e.discount IS DISTINCT FROM r.discount THEN 'discount' END, CASE WHEN e.profit IS DISTINCT FROM r.profit THEN 'profit' END, CASE WHEN e.shipping_cost IS DISTINCT FROM r.shipping_cost THEN 'shipping_cost' END, CASE WHEN e.cashier_id IS DISTINCT FROM r.cashier_id THEN 'cashier_id' END, CASE WHEN e.cashier_first_name IS DISTINCT FROM r.cashier_first_name THEN 'cashier_first_name' END, CASE WHEN e.cashier_last_name IS DISTINCT FROM r.cashier_last_name THEN 'cashier_last_name' END, CASE WHEN e.cashier_email IS DISTINCT FROM r.cashier_email THEN 'cashier_email' END, CASE WHEN e.cashier_phone IS DISTINCT FROM r.cashier_phone THEN 'cashier_phone' END, CASE WHEN e.channel IS DISTINCT FROM r.channel THEN 'channel' END], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, channel FROM offline_feed WHERE row_id IS NOT NULL) e
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ta_insert_dt ASC NULLS FIRST, order_id ASC NULLS FIRST, order_date ASC NULLS FIRST, ship_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_phone ASC NULLS FIRST, customer_segment ASC NULLS FIRST, geo_postalcode ASC NULLS FIRST, geo_city ASC NULLS FIRST, geo_state ASC NULLS FIRST, geo_country ASC NULLS FIRST, geo_region ASC NULLS FIRST, geo_market ASC NULLS FIRST, product_id ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST, product_name ASC NULLS FIRST, product_supplier ASC NULLS FIRST, sales ASC NULLS FIRST, quantity ASC NULLS FIRST, discount ASC NULLS FIRST, profit ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, channel ASC NULLS FIRST, store_type ASC NULLS FIRST, store_id ASC NULLS FIRST, store_address ASC NULLS FIRST, store_phone ASC NULLS FIRST, store_city ASC NULLS FIRST, store_state ASC NULLS FIRST, store_country ASC NULLS FIRST, cashier_id ASC NULLS FIRST, cashier_first_name ASC NULLS FIRST, cashier_last_name ASC NULLS FIRST, cashier_email ASC NULLS FIRST, cashier_phone ASC NULLS FIRST) AS rn
                     FROM offline_staged WHERE row_id IS NOT NULL) WHERE rn = 1) r ON r.row_id = e.row_id
WHERE NOT EXISTS (SELECT 1 FROM offline_staged s WHERE s.row_id IS NOT DISTINCT FROM e.row_id AND s.order_id IS NOT DISTINCT FROM e.order_id AND s.order_date IS NOT DISTINCT FROM e.order_date AND s.ship_date IS NOT DISTINCT FROM e.ship_date AND s.customer_id IS NOT DISTINCT FROM e.customer_id AND s.customer_first_name IS NOT DISTINCT FROM e.customer_first_name AND s.customer_last_name IS NOT DISTINCT FROM e.customer_last_name AND s.customer_phone IS NOT DISTINCT FROM e.customer_phone AND s.customer_segment IS NOT DISTINCT FROM e.customer_segment AND s.geo_postalcode IS NOT DISTINCT FROM e.geo_postalcode AND s.geo_city IS NOT DISTINCT FROM e.geo_city AND s.geo_state IS NOT DISTINCT FROM e.geo_state AND s.geo_country IS NOT DISTINCT FROM e.geo_country AND s.geo_region IS NOT DISTINCT FROM e.geo_region AND s.geo_market IS NOT DISTINCT FROM e.geo_market AND s.store_type IS NOT DISTINCT FROM e.store_type AND s.store_id IS NOT DISTINCT FROM e.store_id AND s.store_address IS NOT DISTINCT FROM e.store_address AND s.store_phone IS NOT DISTINCT FROM e.store_phone AND s.store_city IS NOT DISTINCT FROM e.store_city AND s.store_state IS NOT DISTINCT FROM e.store_state AND s.store_country IS NOT DISTINCT FROM e.store_country AND s.product_id IS NOT DISTINCT FROM e.product_id AND s.category IS NOT DISTINCT FROM e.category AND s.sub_category IS NOT DISTINCT FROM e.sub_category AND s.product_name IS NOT DISTINCT FROM e.product_name AND s.product_supplier IS NOT DISTINCT FROM e.product_supplier AND s.sales IS NOT DISTINCT FROM e.sales AND s.quantity IS NOT DISTINCT FROM e.quantity AND s.discount IS NOT DISTINCT FROM e.discount AND s.profit IS NOT DISTINCT FROM e.profit AND s.shipping_cost IS NOT DISTINCT FROM e.shipping_cost AND s.cashier_id IS NOT DISTINCT FROM e.cashier_id AND s.cashier_first_name IS NOT DISTINCT FROM e.cashier_first_name AND s.cashier_last_name IS NOT DISTINCT FROM e.cashier_last_name AND s.cashier_email IS NOT DISTINCT FROM e.cashier_email AND s.cashier_phone IS NOT DISTINCT FROM e.cashier_phone AND s.channel IS NOT DISTINCT FROM e.channel)
