SELECT sales_id, order_id, date_id, customer_surr_id, product_surr_id, geography_id, store_id, cashier_id, channel, quantity, sales_amount, discount, profit, shipping_cost, total_cost FROM fct_sales
