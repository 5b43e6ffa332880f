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
SELECT order_item_id, order_id, product_id, quantity, sales_amount, discount, profit, shipping_cost FROM items
