SELECT src_no, feed, row_id, order_date AS order_date_text
FROM reasoned WHERE reject_reason IS NULL AND v_order_date IS NULL
