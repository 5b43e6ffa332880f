SELECT g.feed, g.column_name, CAST(coalesce(n.null_rows, 0) AS BIGINT) AS null_rows,
       CAST(coalesce(n.rows, 0) AS BIGINT) AS rows
FROM (SELECT 'online' AS feed, 'order_id' AS column_name UNION ALL SELECT 'online' AS feed, 'order_date' AS column_name UNION ALL SELECT 'online' AS feed, 'customer_id' AS column_name UNION ALL SELECT 'online' AS feed, 'product_id' AS column_name UNION ALL SELECT 'online' AS feed, 'quantity' AS column_name UNION ALL SELECT 'online' AS feed, 'sales' AS column_name UNION ALL SELECT 'online' AS feed, 'channel' AS column_name UNION ALL SELECT 'offline' AS feed, 'order_id' AS column_name UNION ALL SELECT 'offline' AS feed, 'order_date' AS column_name UNION ALL SELECT 'offline' AS feed, 'customer_id' AS column_name UNION ALL SELECT 'offline' AS feed, 'product_id' AS column_name UNION ALL SELECT 'offline' AS feed, 'quantity' AS column_name UNION ALL SELECT 'offline' AS feed, 'sales' AS column_name UNION ALL SELECT 'offline' AS feed, 'channel' AS column_name) g
LEFT JOIN (SELECT feed, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'sales' AS column_name, count(*) FILTER (WHERE sales IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed
    UNION ALL SELECT feed, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_rows, count(*) AS rows FROM conformed GROUP BY feed) n ON n.feed = g.feed AND n.column_name = g.column_name
