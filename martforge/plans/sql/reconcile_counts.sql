SELECT g.feed, CAST(coalesce(s.staged_rows, 0) AS BIGINT) AS staged_rows, CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       CAST(coalesce(s.dropped_rows, 0) AS BIGINT) AS dropped_rows, CAST(coalesce(s.rejected_rows, 0) AS BIGINT) AS rejected_rows,
       coalesce(s.staged_rows, 0) = coalesce(f.fact_rows, 0) + coalesce(s.dropped_rows, 0) + coalesce(s.rejected_rows, 0) AS balanced
FROM (SELECT 'online' AS feed UNION ALL SELECT 'offline') g
LEFT JOIN (SELECT feed, count(*) AS staged_rows,
                  count(*) FILTER (WHERE reject_reason IS NULL AND order_date IS NULL) AS dropped_rows,
                  count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows
           FROM conformed GROUP BY feed) s ON s.feed = g.feed
LEFT JOIN (SELECT feed, count(*) AS fact_rows FROM fct_sales GROUP BY feed) f ON f.feed = g.feed
