SELECT v.src_no, v.customer_id, c.customer_surr_id FROM valid v JOIN dim_customer c ON c.customer_id = v.customer_id
