SELECT r.feed, r.reject_reason AS reason, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / CAST(max(s.staged) AS DOUBLE) AS share
FROM reasoned r JOIN (SELECT feed, count(*) AS staged FROM reasoned GROUP BY feed) s ON s.feed = r.feed
WHERE r.reject_reason IS NOT NULL
GROUP BY r.feed, r.reject_reason
