SELECT 'online' AS table_name, (SELECT count(*) FROM online_staged) AS row_count
UNION ALL SELECT 'offline', (SELECT count(*) FROM offline_staged)
UNION ALL SELECT 'combined', (SELECT count(*) FROM stacked)
