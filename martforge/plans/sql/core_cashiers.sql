SELECT v.cashier_id, v.cashier_first_name AS first_name, v.cashier_last_name AS last_name,
       v.cashier_email AS email, v.cashier_phone AS phone, 'offline' AS source_system,
       TIMESTAMP '2026-11-09 02:15:00' AS ta_insert_dt
FROM (SELECT cashier_id, min(src_no) AS f FROM valid WHERE feed = 'offline' AND cashier_id IS NOT NULL GROUP BY ALL) x
JOIN valid v ON v.src_no = x.f
