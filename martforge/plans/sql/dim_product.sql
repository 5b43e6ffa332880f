SELECT product_surr_id, product_id, product_name, subcategory_name, category_name, product_supplier FROM dim_product
