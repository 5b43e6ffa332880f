SELECT geography_id, market, region, country, state, city, postal_code FROM dim_geography
