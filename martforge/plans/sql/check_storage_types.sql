SELECT src_no, 'product_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(product_name)) > 255
UNION ALL SELECT src_no, 'customer_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim((coalesce(customer_first_name, '') || ' ' || coalesce(customer_last_name, '')))) > 200
UNION ALL SELECT src_no, 'store_address' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(store_address)) > 200
UNION ALL SELECT src_no, 'product_supplier' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(product_supplier)) > 150
UNION ALL SELECT src_no, 'cashier_email' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(cashier_email)) > 150
UNION ALL SELECT src_no, 'geo_market' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_market)) > 100
UNION ALL SELECT src_no, 'geo_region' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_region)) > 100
UNION ALL SELECT src_no, 'geo_country' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_country)) > 100
UNION ALL SELECT src_no, 'geo_state' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_state)) > 100
UNION ALL SELECT src_no, 'geo_city' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_city)) > 100
UNION ALL SELECT src_no, 'category' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(category)) > 100
UNION ALL SELECT src_no, 'sub_category' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(sub_category)) > 100
UNION ALL SELECT src_no, 'customer_first_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(customer_first_name)) > 100
UNION ALL SELECT src_no, 'customer_last_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(customer_last_name)) > 100
UNION ALL SELECT src_no, 'cashier_first_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(cashier_first_name)) > 100
UNION ALL SELECT src_no, 'cashier_last_name' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(cashier_last_name)) > 100
UNION ALL SELECT src_no, 'order_id' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(order_id)) > 50
UNION ALL SELECT src_no, 'customer_id' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(customer_id)) > 50
UNION ALL SELECT src_no, 'product_id' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(product_id)) > 50
UNION ALL SELECT src_no, 'store_id' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(store_id)) > 50
UNION ALL SELECT src_no, 'cashier_id' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(cashier_id)) > 50
UNION ALL SELECT src_no, 'customer_segment' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(customer_segment)) > 50
UNION ALL SELECT src_no, 'customer_phone' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(customer_phone)) > 50
UNION ALL SELECT src_no, 'store_type' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(store_type)) > 50
UNION ALL SELECT src_no, 'store_phone' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(store_phone)) > 50
UNION ALL SELECT src_no, 'cashier_phone' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(cashier_phone)) > 50
UNION ALL SELECT src_no, 'device_type' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(device_type)) > 30
UNION ALL SELECT src_no, 'payment_method' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(payment_method)) > 30
UNION ALL SELECT src_no, 'geo_postalcode' AS column_name, 'too_long' AS problem FROM cleansed WHERE length(rtrim(geo_postalcode)) > 20
UNION ALL SELECT src_no, 'sales', 'overflow' FROM cleansed WHERE replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND regexp_full_match(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT coalesce(abs(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false)
UNION ALL SELECT src_no, 'profit', 'overflow' FROM cleansed WHERE replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND regexp_full_match(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT coalesce(abs(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false)
UNION ALL SELECT src_no, 'shipping_cost', 'overflow' FROM cleansed WHERE replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND regexp_full_match(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT coalesce(abs(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 100000000, false)
UNION ALL SELECT src_no, 'discount', 'overflow' FROM cleansed WHERE discount_overflow
UNION ALL SELECT src_no, 'quantity', 'overflow' FROM cleansed WHERE regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND (TRY_CAST(quantity AS DECIMAL(38,18)) IS NULL OR (TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AND NOT (TRY_CAST(quantity AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647)))
