WITH r AS (SELECT *, pct_commute_45_59 + pct_commute_60_plus AS pct_long_commute FROM {clean} c WHERE median_income > 0),
s AS (SELECT metro_key, period,
         avg(commute_min_proxy) AS m_commute_min_proxy, stddev_pop(commute_min_proxy) AS s_commute_min_proxy,
         avg(pct_car) AS m_pct_car, stddev_pop(pct_car) AS s_pct_car,
         avg(stops_per_km2) AS m_stops_per_km2, stddev_pop(stops_per_km2) AS s_stops_per_km2,
         avg(total_pop) AS m_total_pop, stddev_pop(total_pop) AS s_total_pop,
         avg(pct_long_commute) AS m_pct_long_commute, stddev_pop(pct_long_commute) AS s_pct_long_commute
       FROM r GROUP BY metro_key, period),
z AS (SELECT r.metro_key, r.zcta, r.period, r.rent_to_income,
  CASE WHEN commute_min_proxy IS NULL THEN NULL WHEN s_commute_min_proxy = 0 THEN 0.0 ELSE (commute_min_proxy - m_commute_min_proxy) / s_commute_min_proxy END AS commute_min_proxy_std,
  CASE WHEN pct_car IS NULL THEN NULL WHEN s_pct_car = 0 THEN 0.0 ELSE (pct_car - m_pct_car) / s_pct_car END AS pct_car_std,
  CASE WHEN stops_per_km2 IS NULL THEN NULL WHEN s_stops_per_km2 = 0 THEN 0.0 ELSE (stops_per_km2 - m_stops_per_km2) / s_stops_per_km2 END AS stops_per_km2_std,
  CASE WHEN total_pop IS NULL THEN NULL WHEN s_total_pop = 0 THEN 0.0 ELSE (total_pop - m_total_pop) / s_total_pop END AS total_pop_std,
  CASE WHEN pct_long_commute IS NULL THEN NULL WHEN s_pct_long_commute = 0 THEN 0.0 ELSE (pct_long_commute - m_pct_long_commute) / s_pct_long_commute END AS pct_long_commute_std
  FROM r JOIN s USING (metro_key, period))
SELECT metro_key, zcta, period, commute_min_proxy_std, pct_car_std, stops_per_km2_std, total_pop_std, pct_long_commute_std, rent_to_income + commute_min_proxy_std AS combined_pressure FROM z
