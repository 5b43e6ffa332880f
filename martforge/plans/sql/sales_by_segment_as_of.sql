, p_tuples AS (SELECT category, sub_category, min(src_no) AS first_src FROM valid GROUP BY ALL)
, stored_products AS (
    SELECT v.product_id FROM (SELECT order_date < DATE '2025-01-01' AS early, product_id, min(src_no) AS f FROM valid
                              WHERE order_date IS NOT NULL GROUP BY ALL) x
    JOIN valid v ON v.src_no = x.f
    WHERE v.product_name IS NOT NULL AND v.category IS NOT NULL AND v.sub_category IS NOT NULL)
, items AS (
    SELECT row_number() OVER (ORDER BY src_no) AS order_item_id, order_id, product_id, quantity, sales AS sales_amount,
           discount, profit, shipping_cost, order_date
    FROM valid WHERE order_date IS NOT NULL AND product_id IN (SELECT product_id FROM stored_products))
, cust_days AS (
    SELECT v.customer_id, v.order_date AS day, v.customer_first_name AS first_name, v.customer_last_name AS last_name,
           v.customer_phone AS phone, v.customer_segment AS segment, v.feed
    FROM (SELECT customer_id, order_date, max(src_no) AS l FROM valid WHERE order_date IS NOT NULL GROUP BY ALL) x
    JOIN valid v ON v.src_no = x.l)
, cust_flags AS (
    SELECT *, (row_number() OVER w = 1
               OR first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w
               OR phone IS DISTINCT FROM lag(phone) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w) AS is_start
    FROM cust_days WINDOW w AS (PARTITION BY customer_id ORDER BY day))
, cust_map AS (
    SELECT customer_id, day, max(CASE WHEN is_start THEN day END) OVER (PARTITION BY customer_id ORDER BY day
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_dt FROM cust_flags)
, versions AS (
    SELECT customer_id, first_name, last_name, phone, segment, day AS start_dt,
           lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS end_dt, feed AS source_system
    FROM cust_flags WHERE is_start)
, headers AS (
    SELECT v.* FROM (SELECT order_id, min(src_no) AS f FROM valid WHERE order_date IS NOT NULL GROUP BY ALL) x
    JOIN valid v ON v.src_no = x.f)
, bound_orders AS (
    SELECT h.*, m.start_dt AS customer_start_dt FROM headers h
    JOIN cust_map m ON m.customer_id = h.customer_id AND m.day = h.order_date)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, ver.segment,
       count(DISTINCT i.order_id) AS orders, count(*) AS items, CAST(sum(i.sales_amount) AS DECIMAL(22,2)) AS sales_amount
FROM items i JOIN bound_orders o ON o.order_id = i.order_id
JOIN versions ver ON ver.customer_id = o.customer_id AND ver.start_dt = o.customer_start_dt
GROUP BY ALL
