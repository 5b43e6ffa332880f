SELECT src_no, order_date AS order_date_text, v_order_date AS order_date,
       ship_date AS ship_date_text, v_ship_date AS ship_date FROM cleansed
