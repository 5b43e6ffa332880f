SELECT src_no, feed, row_id,
       CAST(year(v_order_date) * 10000 + month(v_order_date) * 100 + day(v_order_date) AS INTEGER) AS date_id
FROM reasoned
WHERE (reject_reason IS NULL OR reject_reason = 'date_out_of_range') AND v_order_date IS NOT NULL
  AND (v_order_date < DATE '2022-01-01' OR v_order_date >= DATE '2028-01-01')
