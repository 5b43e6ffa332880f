SELECT product_id, src_no, feed, product_name, category, sub_category, product_supplier
FROM valid WHERE src_no IN (SELECT min(src_no) FROM valid GROUP BY product_id)
