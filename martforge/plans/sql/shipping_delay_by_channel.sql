, headers AS (
    SELECT v.* FROM (SELECT order_id, min(src_no) AS f FROM valid WHERE order_date IS NOT NULL GROUP BY ALL) x
    JOIN valid v ON v.src_no = x.f)
SELECT channel, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders,
       avg(date_diff('day', order_date, ship_date)) AS avg_days, CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE ship_date < order_date) AS early_orders
FROM headers WHERE ship_date IS NOT NULL GROUP BY ALL
