SELECT src_no, CAST(0 AS DECIMAL(5,2)) AS discount, TIMESTAMP '2026-11-09 02:15:00' AS ta_insert_dt
FROM valid
