-- Shared steps of the warehouse, stated directly in SQL over the staging
-- tables: the stacked and numbered rows in source order, their cleansed
-- values and reject reason, the valid rows, the dimensions and the fact.
stacked AS (
    SELECT 'online' AS feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, CAST(NULL AS VARCHAR) AS store_type, CAST(NULL AS VARCHAR) AS store_id, CAST(NULL AS VARCHAR) AS store_address, CAST(NULL AS VARCHAR) AS store_phone, CAST(NULL AS VARCHAR) AS store_city, CAST(NULL AS VARCHAR) AS store_state, CAST(NULL AS VARCHAR) AS store_country, CAST(NULL AS VARCHAR) AS cashier_id, CAST(NULL AS VARCHAR) AS cashier_first_name, CAST(NULL AS VARCHAR) AS cashier_last_name, CAST(NULL AS VARCHAR) AS cashier_email, CAST(NULL AS VARCHAR) AS cashier_phone, ta_insert_dt FROM online_staged
    UNION ALL
    SELECT 'offline' AS feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, CAST(NULL AS VARCHAR) AS device_type, CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS session_id, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, ta_insert_dt FROM offline_staged
),
union_feeds AS (
    SELECT row_number() OVER (ORDER BY
        CASE WHEN feed = 'online' THEN 0 ELSE 1 END,
        ta_insert_dt ASC NULLS FIRST,
        CASE WHEN length(row_id) >= 20 THEN row_id ELSE lpad(row_id, 20, '0') END ASC NULLS FIRST,
        order_id ASC NULLS FIRST,
        order_date ASC NULLS FIRST,
        ship_date ASC NULLS FIRST,
        customer_id ASC NULLS FIRST,
        customer_first_name ASC NULLS FIRST,
        customer_last_name ASC NULLS FIRST,
        customer_phone ASC NULLS FIRST,
        customer_segment ASC NULLS FIRST,
        geo_postalcode ASC NULLS FIRST,
        geo_city ASC NULLS FIRST,
        geo_state ASC NULLS FIRST,
        geo_country ASC NULLS FIRST,
        geo_region ASC NULLS FIRST,
        geo_market ASC NULLS FIRST,
        product_id ASC NULLS FIRST,
        category ASC NULLS FIRST,
        sub_category ASC NULLS FIRST,
        product_name ASC NULLS FIRST,
        product_supplier ASC NULLS FIRST,
        sales ASC NULLS FIRST,
        quantity ASC NULLS FIRST,
        discount ASC NULLS FIRST,
        profit ASC NULLS FIRST,
        shipping_cost ASC NULLS FIRST,
        channel ASC NULLS FIRST,
        device_type ASC NULLS FIRST,
        payment_method ASC NULLS FIRST,
        session_id ASC NULLS FIRST,
        store_type ASC NULLS FIRST,
        store_id ASC NULLS FIRST,
        store_address ASC NULLS FIRST,
        store_phone ASC NULLS FIRST,
        store_city ASC NULLS FIRST,
        store_state ASC NULLS FIRST,
        store_country ASC NULLS FIRST,
        cashier_id ASC NULLS FIRST,
        cashier_first_name ASC NULLS FIRST,
        cashier_last_name ASC NULLS FIRST,
        cashier_email ASC NULLS FIRST,
        cashier_phone ASC NULLS FIRST) AS src_no,
        feed, row_id, order_id, order_date, ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, sales, quantity, discount, profit, shipping_cost, channel, device_type, payment_method, session_id, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, ta_insert_dt
    FROM stacked
),
cleansed AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(order_date, '%d.%m.%Y') AS DATE) END AS v_order_date,
        CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(ship_date, '%d.%m.%Y') AS DATE) END AS v_ship_date,
        CASE WHEN replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN NULL WHEN regexp_full_match(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000 THEN CAST(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS v_sales,
        CASE WHEN replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN false ELSE NOT coalesce(regexp_full_match(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(sales, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false) END AS sales_bad,
        CASE WHEN replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN NULL WHEN regexp_full_match(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000 THEN CAST(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS v_profit,
        CASE WHEN replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN false ELSE NOT coalesce(regexp_full_match(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(profit, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 10000000000, false) END AS profit_bad,
        CASE WHEN replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN NULL WHEN regexp_full_match(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 100000000 THEN CAST(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS v_shipping_cost,
        CASE WHEN replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') IS NULL OR replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') IN ('', 'nan') THEN false ELSE NOT coalesce(regexp_full_match(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND abs(round(TRY_CAST(replace(replace(replace(shipping_cost, '$', ''), ' ', ''), ',', '.') AS DECIMAL(38,18)), 2)) < 100000000, false) END AS shipping_cost_bad,
        CASE WHEN coalesce(regexp_full_match(replace(discount, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND abs(round(TRY_CAST(replace(discount, ',', '.') AS DECIMAL(38,18)), 2)) < 1000 THEN CAST(round(TRY_CAST(replace(discount, ',', '.') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) END AS v_discount,
        coalesce(regexp_full_match(replace(discount, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND NOT coalesce(abs(round(TRY_CAST(replace(discount, ',', '.') AS DECIMAL(38,18)), 2)) < 1000, false) AS discount_overflow,
        CASE WHEN coalesce(regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AND TRY_CAST(quantity AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647
             THEN CAST(TRY_CAST(quantity AS DECIMAL(38,18)) AS INTEGER) END AS v_quantity,
        coalesce(regexp_full_match(quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND NOT coalesce(TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AND TRY_CAST(quantity AS DECIMAL(38,18)) BETWEEN -2147483648 AND 2147483647, false) AS quantity_bad,
        CASE WHEN feed = 'online' THEN 'Online' ELSE 'Offline' END AS v_channel,
        (coalesce(length(rtrim(product_name)) > 255, false)
         OR coalesce(length(rtrim((coalesce(customer_first_name, '') || ' ' || coalesce(customer_last_name, '')))) > 200, false)
         OR coalesce(length(rtrim(store_address)) > 200, false)
         OR coalesce(length(rtrim(product_supplier)) > 150, false)
         OR coalesce(length(rtrim(cashier_email)) > 150, false)
         OR coalesce(length(rtrim(geo_market)) > 100, false)
         OR coalesce(length(rtrim(geo_region)) > 100, false)
         OR coalesce(length(rtrim(geo_country)) > 100, false)
         OR coalesce(length(rtrim(geo_state)) > 100, false)
         OR coalesce(length(rtrim(geo_city)) > 100, false)
         OR coalesce(length(rtrim(category)) > 100, false)
         OR coalesce(length(rtrim(sub_category)) > 100, false)
         OR coalesce(length(rtrim(customer_first_name)) > 100, false)
         OR coalesce(length(rtrim(customer_last_name)) > 100, false)
         OR coalesce(length(rtrim(cashier_first_name)) > 100, false)
         OR coalesce(length(rtrim(cashier_last_name)) > 100, false)
         OR coalesce(length(rtrim(order_id)) > 50, false)
         OR coalesce(length(rtrim(customer_id)) > 50, false)
         OR coalesce(length(rtrim(product_id)) > 50, false)
         OR coalesce(length(rtrim(store_id)) > 50, false)
         OR coalesce(length(rtrim(cashier_id)) > 50, false)
         OR coalesce(length(rtrim(customer_segment)) > 50, false)
         OR coalesce(length(rtrim(customer_phone)) > 50, false)
         OR coalesce(length(rtrim(store_type)) > 50, false)
         OR coalesce(length(rtrim(store_phone)) > 50, false)
         OR coalesce(length(rtrim(cashier_phone)) > 50, false)
         OR coalesce(length(rtrim(device_type)) > 30, false)
         OR coalesce(length(rtrim(payment_method)) > 30, false)
         OR coalesce(length(rtrim(geo_postalcode)) > 20, false)) AS too_long
    FROM union_feeds
),
reasoned AS (
    SELECT *,
        CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
             WHEN sales_bad OR profit_bad OR shipping_cost_bad THEN 'bad_money'
             WHEN v_sales IS NULL THEN 'missing_sales'
             WHEN v_quantity IS NULL THEN 'bad_quantity'
             WHEN discount_overflow THEN 'bad_discount'
             WHEN too_long THEN 'too_long'
             WHEN v_order_date IS NOT NULL AND (v_order_date < DATE '2022-01-01' OR v_order_date > DATE '2027-12-31')
                  THEN 'date_out_of_range'
        END AS reject_reason
    FROM cleansed
),
conformed AS (
    SELECT src_no, feed, row_id, order_id, v_order_date AS order_date, v_ship_date AS ship_date, customer_id, customer_first_name, customer_last_name, customer_phone, customer_segment, geo_postalcode, geo_city, geo_state, geo_country, geo_region, geo_market, product_id, category, sub_category, product_name, product_supplier, v_sales AS sales, v_quantity AS quantity, v_discount AS discount, v_profit AS profit, v_shipping_cost AS shipping_cost, v_channel AS channel, device_type, payment_method, session_id, store_type, store_id, store_address, store_phone, store_city, store_state, store_country, cashier_id, cashier_first_name, cashier_last_name, cashier_email, cashier_phone, ta_insert_dt, reject_reason
    FROM reasoned
),
valid AS (
    SELECT * FROM conformed WHERE reject_reason IS NULL
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
           CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
           CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
    FROM (SELECT DISTINCT order_date AS d FROM valid WHERE order_date IS NOT NULL)
),
product_first AS (
    SELECT product_id, min(src_no) AS first_src FROM valid GROUP BY product_id
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY f.first_src) AS product_surr_id, v.product_id, v.product_name,
           v.sub_category AS subcategory_name, v.category AS category_name, v.product_supplier
    FROM product_first f JOIN valid v ON v.src_no = f.first_src
),
customer_first AS (
    SELECT customer_id, min(src_no) AS first_src FROM valid GROUP BY customer_id
),
dim_customer AS (
    SELECT row_number() OVER (ORDER BY f.first_src) AS customer_surr_id, v.customer_id,
           coalesce(v.customer_first_name, '') || ' ' || coalesce(v.customer_last_name, '') AS customer_name,
           v.customer_segment AS segment
    FROM customer_first f JOIN valid v ON v.src_no = f.first_src
),
dim_geography AS (
    SELECT row_number() OVER (ORDER BY first_src) AS geography_id, geo_market AS market, geo_region AS region,
           geo_country AS country, geo_state AS state, geo_city AS city, geo_postalcode AS postal_code
    FROM (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, min(src_no) AS first_src
          FROM valid GROUP BY ALL)
),
dim_store AS (
    SELECT v.store_id, v.store_address, v.store_type, v.store_phone
    FROM (SELECT store_id, min(src_no) AS first_src FROM valid WHERE feed = 'offline' AND store_id IS NOT NULL
          GROUP BY store_id) f JOIN valid v ON v.src_no = f.first_src
),
dim_cashier AS (
    SELECT v.cashier_id, v.cashier_first_name AS first_name, v.cashier_last_name AS last_name,
           v.cashier_email AS email, v.cashier_phone AS phone
    FROM (SELECT cashier_id, min(src_no) AS first_src FROM valid WHERE feed = 'offline' AND cashier_id IS NOT NULL
          GROUP BY cashier_id) f JOIN valid v ON v.src_no = f.first_src
),
fact_rows AS (
    SELECT v.*, p.product_surr_id, c.customer_surr_id, g.geography_id
    FROM valid v
    JOIN dim_product p ON p.product_id = v.product_id
    JOIN dim_customer c ON c.customer_id = v.customer_id
    JOIN dim_geography g ON g.market IS NOT DISTINCT FROM v.geo_market AND g.region IS NOT DISTINCT FROM v.geo_region
        AND g.country IS NOT DISTINCT FROM v.geo_country AND g.state IS NOT DISTINCT FROM v.geo_state
        AND g.city IS NOT DISTINCT FROM v.geo_city AND g.postal_code IS NOT DISTINCT FROM v.geo_postalcode
    WHERE v.order_date IS NOT NULL
),
fct_sales AS (
    SELECT row_number() OVER (ORDER BY src_no) AS sales_id, order_id,
           CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_id,
           customer_surr_id, product_surr_id, geography_id, store_id, cashier_id, channel, quantity,
           sales AS sales_amount, discount, profit, shipping_cost,
           CAST(shipping_cost + (sales - profit) AS DECIMAL(12,2)) AS total_cost, src_no, feed
    FROM fact_rows
)
