SELECT c.metro_key, c.zcta, c.period, c.rent_to_income, c.commute_min_proxy, c.stops_per_km2, c.median_income, s.ALAND20, s.geometry
FROM {clean} c JOIN area_shapes s ON c.zcta = s.ZCTA5CE20
