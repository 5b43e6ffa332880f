SELECT l.feed, l.ta_insert_dt, r.reason, count(x.reject_reason) AS rejects, max(l.load_rows) AS load_rows,
       count(x.reject_reason) / CAST(max(l.load_rows) AS DOUBLE) AS rejected_share
FROM (SELECT feed, ta_insert_dt, count(*) AS load_rows FROM reasoned GROUP BY ALL) l
JOIN (SELECT DISTINCT feed, reject_reason AS reason FROM reasoned WHERE reject_reason IS NOT NULL) r ON r.feed = l.feed
LEFT JOIN reasoned x ON x.feed = l.feed AND x.ta_insert_dt = l.ta_insert_dt AND x.reject_reason = r.reason
GROUP BY l.feed, l.ta_insert_dt, r.reason
