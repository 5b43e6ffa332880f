SELECT CASE GROUPING(region, country, state, city, postal_code) WHEN 31 THEN 'market' WHEN 15 THEN 'region'
            WHEN 7 THEN 'country' WHEN 3 THEN 'state' WHEN 1 THEN 'city' ELSE 'postal_code' END AS level,
       market, region, country, state, city, postal_code, count(DISTINCT order_id) AS orders, count(*) AS fact_rows,
       CAST(sum(sales_amount) AS DECIMAL(22,2)) AS sales_amount, CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM fct_sales f JOIN dim_geography g ON g.geography_id = f.geography_id
GROUP BY GROUPING SETS ((market), (market, region), (market, region, country), (market, region, country, state), (market, region, country, state, city), (market, region, country, state, city, postal_code))
