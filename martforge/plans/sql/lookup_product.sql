SELECT v.src_no, v.product_id, p.product_surr_id FROM valid v JOIN dim_product p ON p.product_id = v.product_id
