, geo_tuples AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, min(src_no) AS first_src FROM valid GROUP BY ALL)
, g_market AS (SELECT geo_market, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL GROUP BY ALL))
, g_region AS (SELECT geo_market, geo_region, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL GROUP BY ALL))
, g_country AS (SELECT geo_market, geo_region, geo_country, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL GROUP BY ALL))
, g_state AS (SELECT geo_market, geo_region, geo_country, geo_state, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL GROUP BY ALL))
, g_city AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL AND geo_city IS NOT NULL GROUP BY ALL))
, g_address AS (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, row_number() OVER (ORDER BY f) AS id FROM (SELECT geo_market, geo_region, geo_country, geo_state, geo_city, geo_postalcode, min(first_src) AS f FROM geo_tuples WHERE geo_market IS NOT NULL AND geo_region IS NOT NULL AND geo_country IS NOT NULL AND geo_state IS NOT NULL AND geo_city IS NOT NULL GROUP BY ALL))
SELECT 'market' AS level, id AS member_id, geo_market AS name, CAST(NULL AS BIGINT) AS parent_id FROM g_market
UNION ALL SELECT 'region', c.id, c.geo_region, p.id FROM g_region c JOIN g_market p ON c.geo_market = p.geo_market
UNION ALL SELECT 'country', c.id, c.geo_country, p.id FROM g_country c JOIN g_region p ON c.geo_market = p.geo_market AND c.geo_region = p.geo_region
UNION ALL SELECT 'state', c.id, c.geo_state, p.id FROM g_state c JOIN g_country p ON c.geo_market = p.geo_market AND c.geo_region = p.geo_region AND c.geo_country = p.geo_country
UNION ALL SELECT 'city', c.id, c.geo_city, p.id FROM g_city c JOIN g_state p ON c.geo_market = p.geo_market AND c.geo_region = p.geo_region AND c.geo_country = p.geo_country AND c.geo_state = p.geo_state
UNION ALL SELECT 'address', c.id, c.geo_postalcode, p.id FROM g_address c JOIN g_city p ON c.geo_market = p.geo_market AND c.geo_region = p.geo_region AND c.geo_country = p.geo_country AND c.geo_state = p.geo_state AND c.geo_city = p.geo_city
