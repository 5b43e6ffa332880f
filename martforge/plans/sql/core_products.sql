, p_tuples AS (SELECT category, sub_category, min(src_no) AS first_src FROM valid GROUP BY ALL)
, p_subcategory AS (SELECT category, sub_category, row_number() OVER (ORDER BY f) AS subcategory_id FROM
    (SELECT category, sub_category, min(first_src) AS f FROM p_tuples
     WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY ALL))
, batch_first AS (
    SELECT b, v.product_id, v.product_name, v.product_supplier, s.subcategory_id, v.feed AS source_system
    FROM (SELECT CASE WHEN order_date < DATE '2025-01-01' THEN 1 ELSE 2 END AS b, product_id, min(src_no) AS f
          FROM valid WHERE order_date IS NOT NULL GROUP BY ALL) x
    JOIN valid v ON v.src_no = x.f
    LEFT JOIN p_subcategory s ON s.category = v.category AND s.sub_category = v.sub_category
    WHERE v.product_name IS NOT NULL AND v.category IS NOT NULL AND v.sub_category IS NOT NULL)
, b1 AS (SELECT * FROM batch_first WHERE b = 1)
, b2 AS (SELECT * FROM batch_first WHERE b = 2)
SELECT coalesce(b2.product_id, b1.product_id) AS product_id,
       CASE WHEN b2.product_id IS NOT NULL THEN b2.product_name ELSE b1.product_name END AS product_name,
       CASE WHEN b2.product_id IS NOT NULL THEN b2.product_supplier ELSE b1.product_supplier END AS product_supplier,
       CASE WHEN b2.product_id IS NOT NULL THEN b2.subcategory_id ELSE b1.subcategory_id END AS subcategory_id,
       CASE WHEN b2.product_id IS NOT NULL THEN b2.source_system ELSE b1.source_system END AS source_system,
       CASE WHEN b1.product_id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE TIMESTAMP '2026-11-09 02:15:00' END AS ta_insert_dt,
       CASE WHEN b1.product_id IS NULL THEN TIMESTAMP '2026-11-09 02:15:00'
            WHEN b2.product_id IS NOT NULL AND (b1.product_name IS DISTINCT FROM b2.product_name
                 OR b1.product_supplier IS DISTINCT FROM b2.product_supplier
                 OR b1.subcategory_id IS DISTINCT FROM b2.subcategory_id) THEN TIMESTAMP '2026-11-09 02:15:00'
            ELSE TIMESTAMP '2025-01-01 00:00:00' END AS ta_update_dt
FROM b1 FULL OUTER JOIN b2 ON b1.product_id = b2.product_id
