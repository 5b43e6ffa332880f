SELECT 'online' AS feed, 'row_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE row_id IS NULL) AS nulls, count(*) FILTER (WHERE row_id = '') AS empties, count(*) FILTER (WHERE row_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT row_id) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empties, count(*) FILTER (WHERE order_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT order_id) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'order_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS nulls, count(*) FILTER (WHERE order_date = '') AS empties, count(*) FILTER (WHERE order_date IS NOT NULL AND (NOT regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') OR try_strptime(order_date, '%d.%m.%Y') IS NULL)) AS invalid, count(DISTINCT order_date) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'ship_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ship_date IS NULL) AS nulls, count(*) FILTER (WHERE ship_date = '') AS empties, count(*) FILTER (WHERE ship_date IS NOT NULL AND (NOT regexp_full_match(ship_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') OR try_strptime(ship_date, '%d.%m.%Y') IS NULL)) AS invalid, count(DISTINCT ship_date) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties, count(*) FILTER (WHERE customer_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_id) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'customer_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_first_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_first_name = '') AS empties, count(*) FILTER (WHERE customer_first_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_first_name) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'customer_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_last_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_last_name = '') AS empties, count(*) FILTER (WHERE customer_last_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_last_name) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'customer_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_phone IS NULL) AS nulls, count(*) FILTER (WHERE customer_phone = '') AS empties, count(*) FILTER (WHERE customer_phone IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_phone) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'customer_segment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_segment IS NULL) AS nulls, count(*) FILTER (WHERE customer_segment = '') AS empties, count(*) FILTER (WHERE customer_segment IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_segment) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_postalcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_postalcode IS NULL) AS nulls, count(*) FILTER (WHERE geo_postalcode = '') AS empties, count(*) FILTER (WHERE geo_postalcode IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_postalcode) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_city IS NULL) AS nulls, count(*) FILTER (WHERE geo_city = '') AS empties, count(*) FILTER (WHERE geo_city IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_city) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_state IS NULL) AS nulls, count(*) FILTER (WHERE geo_state = '') AS empties, count(*) FILTER (WHERE geo_state IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_state) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_country IS NULL) AS nulls, count(*) FILTER (WHERE geo_country = '') AS empties, count(*) FILTER (WHERE geo_country IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_country) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_region IS NULL) AS nulls, count(*) FILTER (WHERE geo_region = '') AS empties, count(*) FILTER (WHERE geo_region IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_region) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'geo_market' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_market IS NULL) AS nulls, count(*) FILTER (WHERE geo_market = '') AS empties, count(*) FILTER (WHERE geo_market IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_market) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id = '') AS empties, count(*) FILTER (WHERE product_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_id) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS empties, count(*) FILTER (WHERE category IS NOT NULL AND (false)) AS invalid, count(DISTINCT category) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'sub_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sub_category IS NULL) AS nulls, count(*) FILTER (WHERE sub_category = '') AS empties, count(*) FILTER (WHERE sub_category IS NOT NULL AND (false)) AS invalid, count(DISTINCT sub_category) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name = '') AS empties, count(*) FILTER (WHERE product_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_name) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'product_supplier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_supplier IS NULL) AS nulls, count(*) FILTER (WHERE product_supplier = '') AS empties, count(*) FILTER (WHERE product_supplier IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_supplier) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'sales' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sales IS NULL) AS nulls, count(*) FILTER (WHERE sales = '') AS empties, count(*) FILTER (WHERE sales IS NOT NULL AND (replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false))) AS invalid, count(DISTINCT sales) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS nulls, count(*) FILTER (WHERE quantity = '') AS empties, count(*) FILTER (WHERE quantity IS NOT NULL AND (NOT coalesce(regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AND TRY_CAST(quantity AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647, false))) AS invalid, count(DISTINCT quantity) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'discount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE discount IS NULL) AS nulls, count(*) FILTER (WHERE discount = '') AS empties, count(*) FILTER (WHERE discount IS NOT NULL AND (NOT coalesce(regexp_full_match(replace(discount, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(discount, ',', '.') AS DECIMAL(38,18)), 2)) < 1000, false))) AS invalid, count(DISTINCT discount) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'profit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE profit IS NULL) AS nulls, count(*) FILTER (WHERE profit = '') AS empties, count(*) FILTER (WHERE profit IS NOT NULL AND (replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false))) AS invalid, count(DISTINCT profit) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'shipping_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipping_cost IS NULL) AS nulls, count(*) FILTER (WHERE shipping_cost = '') AS empties, count(*) FILTER (WHERE shipping_cost IS NOT NULL AND (replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 100000000, false))) AS invalid, count(DISTINCT shipping_cost) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel IS NULL) AS nulls, count(*) FILTER (WHERE channel = '') AS empties, count(*) FILTER (WHERE channel IS NOT NULL AND (false)) AS invalid, count(DISTINCT channel) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'device_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE device_type IS NULL) AS nulls, count(*) FILTER (WHERE device_type = '') AS empties, count(*) FILTER (WHERE device_type IS NOT NULL AND (false)) AS invalid, count(DISTINCT device_type) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'payment_method' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_method IS NULL) AS nulls, count(*) FILTER (WHERE payment_method = '') AS empties, count(*) FILTER (WHERE payment_method IS NOT NULL AND (false)) AS invalid, count(DISTINCT payment_method) AS distinct_values FROM online_feed
UNION ALL SELECT 'online' AS feed, 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS nulls, count(*) FILTER (WHERE session_id = '') AS empties, count(*) FILTER (WHERE session_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT session_id) AS distinct_values FROM online_feed
UNION ALL SELECT 'offline' AS feed, 'row_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE row_id IS NULL) AS nulls, count(*) FILTER (WHERE row_id = '') AS empties, count(*) FILTER (WHERE row_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT row_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls, count(*) FILTER (WHERE order_id = '') AS empties, count(*) FILTER (WHERE order_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT order_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'order_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS nulls, count(*) FILTER (WHERE order_date = '') AS empties, count(*) FILTER (WHERE order_date IS NOT NULL AND (NOT regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') OR try_strptime(order_date, '%d.%m.%Y') IS NULL)) AS invalid, count(DISTINCT order_date) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'ship_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ship_date IS NULL) AS nulls, count(*) FILTER (WHERE ship_date = '') AS empties, count(*) FILTER (WHERE ship_date IS NOT NULL AND (NOT regexp_full_match(ship_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') OR try_strptime(ship_date, '%d.%m.%Y') IS NULL)) AS invalid, count(DISTINCT ship_date) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id = '') AS empties, count(*) FILTER (WHERE customer_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'customer_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_first_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_first_name = '') AS empties, count(*) FILTER (WHERE customer_first_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_first_name) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'customer_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_last_name IS NULL) AS nulls, count(*) FILTER (WHERE customer_last_name = '') AS empties, count(*) FILTER (WHERE customer_last_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_last_name) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'customer_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_phone IS NULL) AS nulls, count(*) FILTER (WHERE customer_phone = '') AS empties, count(*) FILTER (WHERE customer_phone IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_phone) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'customer_segment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_segment IS NULL) AS nulls, count(*) FILTER (WHERE customer_segment = '') AS empties, count(*) FILTER (WHERE customer_segment IS NOT NULL AND (false)) AS invalid, count(DISTINCT customer_segment) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_postalcode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_postalcode IS NULL) AS nulls, count(*) FILTER (WHERE geo_postalcode = '') AS empties, count(*) FILTER (WHERE geo_postalcode IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_postalcode) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_city IS NULL) AS nulls, count(*) FILTER (WHERE geo_city = '') AS empties, count(*) FILTER (WHERE geo_city IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_city) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_state IS NULL) AS nulls, count(*) FILTER (WHERE geo_state = '') AS empties, count(*) FILTER (WHERE geo_state IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_state) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_country IS NULL) AS nulls, count(*) FILTER (WHERE geo_country = '') AS empties, count(*) FILTER (WHERE geo_country IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_country) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_region IS NULL) AS nulls, count(*) FILTER (WHERE geo_region = '') AS empties, count(*) FILTER (WHERE geo_region IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_region) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'geo_market' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_market IS NULL) AS nulls, count(*) FILTER (WHERE geo_market = '') AS empties, count(*) FILTER (WHERE geo_market IS NOT NULL AND (false)) AS invalid, count(DISTINCT geo_market) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_type IS NULL) AS nulls, count(*) FILTER (WHERE store_type = '') AS empties, count(*) FILTER (WHERE store_type IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_type) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_id IS NULL) AS nulls, count(*) FILTER (WHERE store_id = '') AS empties, count(*) FILTER (WHERE store_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_address IS NULL) AS nulls, count(*) FILTER (WHERE store_address = '') AS empties, count(*) FILTER (WHERE store_address IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_address) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_phone IS NULL) AS nulls, count(*) FILTER (WHERE store_phone = '') AS empties, count(*) FILTER (WHERE store_phone IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_phone) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_city IS NULL) AS nulls, count(*) FILTER (WHERE store_city = '') AS empties, count(*) FILTER (WHERE store_city IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_city) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_state IS NULL) AS nulls, count(*) FILTER (WHERE store_state = '') AS empties, count(*) FILTER (WHERE store_state IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_state) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'store_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_country IS NULL) AS nulls, count(*) FILTER (WHERE store_country = '') AS empties, count(*) FILTER (WHERE store_country IS NOT NULL AND (false)) AS invalid, count(DISTINCT store_country) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls, count(*) FILTER (WHERE product_id = '') AS empties, count(*) FILTER (WHERE product_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) FILTER (WHERE category = '') AS empties, count(*) FILTER (WHERE category IS NOT NULL AND (false)) AS invalid, count(DISTINCT category) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'sub_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sub_category IS NULL) AS nulls, count(*) FILTER (WHERE sub_category = '') AS empties, count(*) FILTER (WHERE sub_category IS NOT NULL AND (false)) AS invalid, count(DISTINCT sub_category) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'product_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls, count(*) FILTER (WHERE product_name = '') AS empties, count(*) FILTER (WHERE product_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_name) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'product_supplier' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_supplier IS NULL) AS nulls, count(*) FILTER (WHERE product_supplier = '') AS empties, count(*) FILTER (WHERE product_supplier IS NOT NULL AND (false)) AS invalid, count(DISTINCT product_supplier) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'sales' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sales IS NULL) AS nulls, count(*) FILTER (WHERE sales = '') AS empties, count(*) FILTER (WHERE sales IS NOT NULL AND (replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false))) AS invalid, count(DISTINCT sales) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'quantity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS nulls, count(*) FILTER (WHERE quantity = '') AS empties, count(*) FILTER (WHERE quantity IS NOT NULL AND (NOT coalesce(regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AND TRY_CAST(quantity AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647, false))) AS invalid, count(DISTINCT quantity) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'discount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE discount IS NULL) AS nulls, count(*) FILTER (WHERE discount = '') AS empties, count(*) FILTER (WHERE discount IS NOT NULL AND (NOT coalesce(regexp_full_match(replace(discount, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(discount, ',', '.') AS DECIMAL(38,18)), 2)) < 1000, false))) AS invalid, count(DISTINCT discount) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'profit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE profit IS NULL) AS nulls, count(*) FILTER (WHERE profit = '') AS empties, count(*) FILTER (WHERE profit IS NOT NULL AND (replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false))) AS invalid, count(DISTINCT profit) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'shipping_cost' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipping_cost IS NULL) AS nulls, count(*) FILTER (WHERE shipping_cost = '') AS empties, count(*) FILTER (WHERE shipping_cost IS NOT NULL AND (replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') NOT IN ('', 'nan') AND NOT coalesce(regexp_full_match(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 100000000, false))) AS invalid, count(DISTINCT shipping_cost) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'cashier_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cashier_id IS NULL) AS nulls, count(*) FILTER (WHERE cashier_id = '') AS empties, count(*) FILTER (WHERE cashier_id IS NOT NULL AND (false)) AS invalid, count(DISTINCT cashier_id) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'cashier_first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cashier_first_name IS NULL) AS nulls, count(*) FILTER (WHERE cashier_first_name = '') AS empties, count(*) FILTER (WHERE cashier_first_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT cashier_first_name) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'cashier_last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cashier_last_name IS NULL) AS nulls, count(*) FILTER (WHERE cashier_last_name = '') AS empties, count(*) FILTER (WHERE cashier_last_name IS NOT NULL AND (false)) AS invalid, count(DISTINCT cashier_last_name) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'cashier_email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cashier_email IS NULL) AS nulls, count(*) FILTER (WHERE cashier_email = '') AS empties, count(*) FILTER (WHERE cashier_email IS NOT NULL AND (false)) AS invalid, count(DISTINCT cashier_email) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'cashier_phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cashier_phone IS NULL) AS nulls, count(*) FILTER (WHERE cashier_phone = '') AS empties, count(*) FILTER (WHERE cashier_phone IS NOT NULL AND (false)) AS invalid, count(DISTINCT cashier_phone) AS distinct_values FROM offline_feed
UNION ALL SELECT 'offline' AS feed, 'channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel IS NULL) AS nulls, count(*) FILTER (WHERE channel = '') AS empties, count(*) FILTER (WHERE channel IS NOT NULL AND (false)) AS invalid, count(DISTINCT channel) AS distinct_values FROM offline_feed
