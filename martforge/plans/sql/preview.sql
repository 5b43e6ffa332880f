SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ta_insert_dt ASC NULLS FIRST,
           CASE WHEN length(row_id) >= 20 THEN row_id ELSE lpad(row_id, 20, '0') END ASC NULLS FIRST, order_id ASC NULLS FIRST, order_date ASC NULLS FIRST, ship_date ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_phone ASC NULLS FIRST, customer_segment ASC NULLS FIRST, geo_postalcode ASC NULLS FIRST, geo_city ASC NULLS FIRST, geo_state ASC NULLS FIRST, geo_country ASC NULLS FIRST, geo_region ASC NULLS FIRST, geo_market ASC NULLS FIRST, product_id ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST, product_name ASC NULLS FIRST, product_supplier ASC NULLS FIRST, sales ASC NULLS FIRST, quantity ASC NULLS FIRST, discount ASC NULLS FIRST, profit ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, channel ASC NULLS FIRST, device_type ASC NULLS FIRST, payment_method ASC NULLS FIRST, session_id ASC NULLS FIRST) AS row_pos,
         row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, ta_insert_dt
  FROM online_staged) WHERE row_pos <= 10
