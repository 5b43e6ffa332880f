SELECT cashier_id, first_name, last_name, email, phone FROM dim_cashier
