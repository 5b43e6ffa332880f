SELECT customer_surr_id, customer_id, customer_name, segment FROM dim_customer
