SELECT v.src_no, g.geography_id FROM valid v JOIN dim_geography g
  ON g.market IS NOT DISTINCT FROM v.geo_market AND g.region IS NOT DISTINCT FROM v.geo_region
 AND g.country IS NOT DISTINCT FROM v.geo_country AND g.state IS NOT DISTINCT FROM v.geo_state
 AND g.city IS NOT DISTINCT FROM v.geo_city AND g.postal_code IS NOT DISTINCT FROM v.geo_postalcode
