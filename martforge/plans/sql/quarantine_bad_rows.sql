SELECT src_no, feed, row_id, ta_insert_dt, reject_reason AS reason
FROM reasoned WHERE reject_reason IS NOT NULL
