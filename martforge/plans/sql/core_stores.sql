, geo_tuples AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, min(src_no) AS first_src FROM valid GROUP BY ALL)
, g_market AS (SELECT geo_market, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL GROUP BY ALL))
, g_region AS (SELECT geo_market, geo_region, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL GROUP BY ALL))
, g_country AS (SELECT geo_market, geo_region, geo_country, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL GROUP BY ALL))
, g_state AS (SELECT geo_market, geo_region, geo_country, geo_state, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL GROUP BY ALL))
, g_city AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL AND geo_city IS NOT NULL GROUP BY ALL))
, g_address AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL AND geo_city IS NOT NULL GROUP BY ALL))
, store_first AS (
    SELECT v.* FROM (SELECT store_id, min(src_no) AS f FROM valid WHERE feed = 'offline' AND store_id IS NOT NULL
                     GROUP BY ALL) x JOIN valid v ON v.src_no = x.f)
, city_match AS (
    SELECT geo_city, geo_state, geo_country, min(id) AS city_id FROM g_city GROUP BY ALL HAVING count(*) = 1)
, bound AS (
    SELECT s.store_id, s.store_type, s.store_phone, m.city_id FROM store_first s
    LEFT JOIN city_match m ON m.geo_city = s.store_city AND m.geo_state = s.store_state
                          AND m.geo_country = s.store_country)
, have AS (
    SELECT n.city_id, a.id AS address_id
    FROM (SELECT DISTINCT city_id FROM bound WHERE city_id IS NOT NULL) n
    JOIN g_city c ON c.id = n.city_id
    LEFT JOIN (SELECT * FROM g_address WHERE geo_postalcode IS NULL) a ON a.geo_market = c.geo_market AND a.geo_region = c.geo_region AND a.geo_country = c.geo_country AND a.geo_state = c.geo_state AND a.geo_city = c.geo_city)
, added AS (
    SELECT city_id, (SELECT max(id) FROM g_address) + row_number() OVER (ORDER BY city_id) AS address_id
    FROM have WHERE address_id IS NULL)
, store_address AS (
    SELECT city_id, address_id FROM have WHERE address_id IS NOT NULL
    UNION ALL SELECT city_id, address_id FROM added)
SELECT b.store_id, b.store_type, b.store_phone, b.city_id, a.address_id, 'offline' AS source_system
FROM bound b LEFT JOIN store_address a ON a.city_id = b.city_id
