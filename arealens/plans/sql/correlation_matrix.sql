WITH a AS (SELECT metro_key, period,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND rent_to_income IS NOT NULL) AS n0_0, covar_pop(rent_to_income, rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND rent_to_income IS NOT NULL) AS c0_0, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND rent_to_income IS NOT NULL) AS va0_0, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND rent_to_income IS NOT NULL) AS vb0_0,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND commute_min_proxy IS NOT NULL) AS n0_1, covar_pop(rent_to_income, commute_min_proxy) FILTER (WHERE rent_to_income IS NOT NULL AND commute_min_proxy IS NOT NULL) AS c0_1, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND commute_min_proxy IS NOT NULL) AS va0_1, var_pop(commute_min_proxy) FILTER (WHERE rent_to_income IS NOT NULL AND commute_min_proxy IS NOT NULL) AS vb0_1,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND renter_share IS NOT NULL) AS n0_2, covar_pop(rent_to_income, renter_share) FILTER (WHERE rent_to_income IS NOT NULL AND renter_share IS NOT NULL) AS c0_2, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND renter_share IS NOT NULL) AS va0_2, var_pop(renter_share) FILTER (WHERE rent_to_income IS NOT NULL AND renter_share IS NOT NULL) AS vb0_2,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND pct_car IS NOT NULL) AS n0_3, covar_pop(rent_to_income, pct_car) FILTER (WHERE rent_to_income IS NOT NULL AND pct_car IS NOT NULL) AS c0_3, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND pct_car IS NOT NULL) AS va0_3, var_pop(pct_car) FILTER (WHERE rent_to_income IS NOT NULL AND pct_car IS NOT NULL) AS vb0_3,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND pop_density IS NOT NULL) AS n0_4, covar_pop(rent_to_income, pop_density) FILTER (WHERE rent_to_income IS NOT NULL AND pop_density IS NOT NULL) AS c0_4, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND pop_density IS NOT NULL) AS va0_4, var_pop(pop_density) FILTER (WHERE rent_to_income IS NOT NULL AND pop_density IS NOT NULL) AS vb0_4,
  count(*) FILTER (WHERE rent_to_income IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n0_5, covar_pop(rent_to_income, stops_per_km2) FILTER (WHERE rent_to_income IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c0_5, var_pop(rent_to_income) FILTER (WHERE rent_to_income IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va0_5, var_pop(stops_per_km2) FILTER (WHERE rent_to_income IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb0_5,
  count(*) FILTER (WHERE commute_min_proxy IS NOT NULL AND commute_min_proxy IS NOT NULL) AS n1_1, covar_pop(commute_min_proxy, commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND commute_min_proxy IS NOT NULL) AS c1_1, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND commute_min_proxy IS NOT NULL) AS va1_1, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND commute_min_proxy IS NOT NULL) AS vb1_1,
  count(*) FILTER (WHERE commute_min_proxy IS NOT NULL AND renter_share IS NOT NULL) AS n1_2, covar_pop(commute_min_proxy, renter_share) FILTER (WHERE commute_min_proxy IS NOT NULL AND renter_share IS NOT NULL) AS c1_2, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND renter_share IS NOT NULL) AS va1_2, var_pop(renter_share) FILTER (WHERE commute_min_proxy IS NOT NULL AND renter_share IS NOT NULL) AS vb1_2,
  count(*) FILTER (WHERE commute_min_proxy IS NOT NULL AND pct_car IS NOT NULL) AS n1_3, covar_pop(commute_min_proxy, pct_car) FILTER (WHERE commute_min_proxy IS NOT NULL AND pct_car IS NOT NULL) AS c1_3, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND pct_car IS NOT NULL) AS va1_3, var_pop(pct_car) FILTER (WHERE commute_min_proxy IS NOT NULL AND pct_car IS NOT NULL) AS vb1_3,
  count(*) FILTER (WHERE commute_min_proxy IS NOT NULL AND pop_density IS NOT NULL) AS n1_4, covar_pop(commute_min_proxy, pop_density) FILTER (WHERE commute_min_proxy IS NOT NULL AND pop_density IS NOT NULL) AS c1_4, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND pop_density IS NOT NULL) AS va1_4, var_pop(pop_density) FILTER (WHERE commute_min_proxy IS NOT NULL AND pop_density IS NOT NULL) AS vb1_4,
  count(*) FILTER (WHERE commute_min_proxy IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n1_5, covar_pop(commute_min_proxy, stops_per_km2) FILTER (WHERE commute_min_proxy IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c1_5, var_pop(commute_min_proxy) FILTER (WHERE commute_min_proxy IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va1_5, var_pop(stops_per_km2) FILTER (WHERE commute_min_proxy IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb1_5,
  count(*) FILTER (WHERE renter_share IS NOT NULL AND renter_share IS NOT NULL) AS n2_2, covar_pop(renter_share, renter_share) FILTER (WHERE renter_share IS NOT NULL AND renter_share IS NOT NULL) AS c2_2, var_pop(renter_share) FILTER (WHERE renter_share IS NOT NULL AND renter_share IS NOT NULL) AS va2_2, var_pop(renter_share) FILTER (WHERE renter_share IS NOT NULL AND renter_share IS NOT NULL) AS vb2_2,
  count(*) FILTER (WHERE renter_share IS NOT NULL AND pct_car IS NOT NULL) AS n2_3, covar_pop(renter_share, pct_car) FILTER (WHERE renter_share IS NOT NULL AND pct_car IS NOT NULL) AS c2_3, var_pop(renter_share) FILTER (WHERE renter_share IS NOT NULL AND pct_car IS NOT NULL) AS va2_3, var_pop(pct_car) FILTER (WHERE renter_share IS NOT NULL AND pct_car IS NOT NULL) AS vb2_3,
  count(*) FILTER (WHERE renter_share IS NOT NULL AND pop_density IS NOT NULL) AS n2_4, covar_pop(renter_share, pop_density) FILTER (WHERE renter_share IS NOT NULL AND pop_density IS NOT NULL) AS c2_4, var_pop(renter_share) FILTER (WHERE renter_share IS NOT NULL AND pop_density IS NOT NULL) AS va2_4, var_pop(pop_density) FILTER (WHERE renter_share IS NOT NULL AND pop_density IS NOT NULL) AS vb2_4,
  count(*) FILTER (WHERE renter_share IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n2_5, covar_pop(renter_share, stops_per_km2) FILTER (WHERE renter_share IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c2_5, var_pop(renter_share) FILTER (WHERE renter_share IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va2_5, var_pop(stops_per_km2) FILTER (WHERE renter_share IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb2_5,
  count(*) FILTER (WHERE pct_car IS NOT NULL AND pct_car IS NOT NULL) AS n3_3, covar_pop(pct_car, pct_car) FILTER (WHERE pct_car IS NOT NULL AND pct_car IS NOT NULL) AS c3_3, var_pop(pct_car) FILTER (WHERE pct_car IS NOT NULL AND pct_car IS NOT NULL) AS va3_3, var_pop(pct_car) FILTER (WHERE pct_car IS NOT NULL AND pct_car IS NOT NULL) AS vb3_3,
  count(*) FILTER (WHERE pct_car IS NOT NULL AND pop_density IS NOT NULL) AS n3_4, covar_pop(pct_car, pop_density) FILTER (WHERE pct_car IS NOT NULL AND pop_density IS NOT NULL) AS c3_4, var_pop(pct_car) FILTER (WHERE pct_car IS NOT NULL AND pop_density IS NOT NULL) AS va3_4, var_pop(pop_density) FILTER (WHERE pct_car IS NOT NULL AND pop_density IS NOT NULL) AS vb3_4,
  count(*) FILTER (WHERE pct_car IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n3_5, covar_pop(pct_car, stops_per_km2) FILTER (WHERE pct_car IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c3_5, var_pop(pct_car) FILTER (WHERE pct_car IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va3_5, var_pop(stops_per_km2) FILTER (WHERE pct_car IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb3_5,
  count(*) FILTER (WHERE pop_density IS NOT NULL AND pop_density IS NOT NULL) AS n4_4, covar_pop(pop_density, pop_density) FILTER (WHERE pop_density IS NOT NULL AND pop_density IS NOT NULL) AS c4_4, var_pop(pop_density) FILTER (WHERE pop_density IS NOT NULL AND pop_density IS NOT NULL) AS va4_4, var_pop(pop_density) FILTER (WHERE pop_density IS NOT NULL AND pop_density IS NOT NULL) AS vb4_4,
  count(*) FILTER (WHERE pop_density IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n4_5, covar_pop(pop_density, stops_per_km2) FILTER (WHERE pop_density IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c4_5, var_pop(pop_density) FILTER (WHERE pop_density IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va4_5, var_pop(stops_per_km2) FILTER (WHERE pop_density IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb4_5,
  count(*) FILTER (WHERE stops_per_km2 IS NOT NULL AND stops_per_km2 IS NOT NULL) AS n5_5, covar_pop(stops_per_km2, stops_per_km2) FILTER (WHERE stops_per_km2 IS NOT NULL AND stops_per_km2 IS NOT NULL) AS c5_5, var_pop(stops_per_km2) FILTER (WHERE stops_per_km2 IS NOT NULL AND stops_per_km2 IS NOT NULL) AS va5_5, var_pop(stops_per_km2) FILTER (WHERE stops_per_km2 IS NOT NULL AND stops_per_km2 IS NOT NULL) AS vb5_5
  FROM {clean} c GROUP BY metro_key, period)
SELECT metro_key, period, 'rent_to_income' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_0 >= 2 AND va0_0 > 0 THEN 1.0 END AS r, n0_0 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'rent_to_income' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n0_1 >= 2 AND va0_1 > 0 AND vb0_1 > 0 THEN greatest(-1.0, least(1.0, c0_1 / sqrt(va0_1 * vb0_1))) END AS r, n0_1 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'rent_to_income' AS col_a, 'renter_share' AS col_b, CASE WHEN n0_2 >= 2 AND va0_2 > 0 AND vb0_2 > 0 THEN greatest(-1.0, least(1.0, c0_2 / sqrt(va0_2 * vb0_2))) END AS r, n0_2 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'rent_to_income' AS col_a, 'pct_car' AS col_b, CASE WHEN n0_3 >= 2 AND va0_3 > 0 AND vb0_3 > 0 THEN greatest(-1.0, least(1.0, c0_3 / sqrt(va0_3 * vb0_3))) END AS r, n0_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'rent_to_income' AS col_a, 'pop_density' AS col_b, CASE WHEN n0_4 >= 2 AND va0_4 > 0 AND vb0_4 > 0 THEN greatest(-1.0, least(1.0, c0_4 / sqrt(va0_4 * vb0_4))) END AS r, n0_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'rent_to_income' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n0_5 >= 2 AND va0_5 > 0 AND vb0_5 > 0 THEN greatest(-1.0, least(1.0, c0_5 / sqrt(va0_5 * vb0_5))) END AS r, n0_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_1 >= 2 AND va0_1 > 0 AND vb0_1 > 0 THEN greatest(-1.0, least(1.0, c0_1 / sqrt(va0_1 * vb0_1))) END AS r, n0_1 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n1_1 >= 2 AND va1_1 > 0 THEN 1.0 END AS r, n1_1 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'renter_share' AS col_b, CASE WHEN n1_2 >= 2 AND va1_2 > 0 AND vb1_2 > 0 THEN greatest(-1.0, least(1.0, c1_2 / sqrt(va1_2 * vb1_2))) END AS r, n1_2 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'pct_car' AS col_b, CASE WHEN n1_3 >= 2 AND va1_3 > 0 AND vb1_3 > 0 THEN greatest(-1.0, least(1.0, c1_3 / sqrt(va1_3 * vb1_3))) END AS r, n1_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'pop_density' AS col_b, CASE WHEN n1_4 >= 2 AND va1_4 > 0 AND vb1_4 > 0 THEN greatest(-1.0, least(1.0, c1_4 / sqrt(va1_4 * vb1_4))) END AS r, n1_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'commute_min_proxy' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n1_5 >= 2 AND va1_5 > 0 AND vb1_5 > 0 THEN greatest(-1.0, least(1.0, c1_5 / sqrt(va1_5 * vb1_5))) END AS r, n1_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_2 >= 2 AND va0_2 > 0 AND vb0_2 > 0 THEN greatest(-1.0, least(1.0, c0_2 / sqrt(va0_2 * vb0_2))) END AS r, n0_2 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n1_2 >= 2 AND va1_2 > 0 AND vb1_2 > 0 THEN greatest(-1.0, least(1.0, c1_2 / sqrt(va1_2 * vb1_2))) END AS r, n1_2 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'renter_share' AS col_b, CASE WHEN n2_2 >= 2 AND va2_2 > 0 THEN 1.0 END AS r, n2_2 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'pct_car' AS col_b, CASE WHEN n2_3 >= 2 AND va2_3 > 0 AND vb2_3 > 0 THEN greatest(-1.0, least(1.0, c2_3 / sqrt(va2_3 * vb2_3))) END AS r, n2_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'pop_density' AS col_b, CASE WHEN n2_4 >= 2 AND va2_4 > 0 AND vb2_4 > 0 THEN greatest(-1.0, least(1.0, c2_4 / sqrt(va2_4 * vb2_4))) END AS r, n2_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'renter_share' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n2_5 >= 2 AND va2_5 > 0 AND vb2_5 > 0 THEN greatest(-1.0, least(1.0, c2_5 / sqrt(va2_5 * vb2_5))) END AS r, n2_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_3 >= 2 AND va0_3 > 0 AND vb0_3 > 0 THEN greatest(-1.0, least(1.0, c0_3 / sqrt(va0_3 * vb0_3))) END AS r, n0_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n1_3 >= 2 AND va1_3 > 0 AND vb1_3 > 0 THEN greatest(-1.0, least(1.0, c1_3 / sqrt(va1_3 * vb1_3))) END AS r, n1_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'renter_share' AS col_b, CASE WHEN n2_3 >= 2 AND va2_3 > 0 AND vb2_3 > 0 THEN greatest(-1.0, least(1.0, c2_3 / sqrt(va2_3 * vb2_3))) END AS r, n2_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'pct_car' AS col_b, CASE WHEN n3_3 >= 2 AND va3_3 > 0 THEN 1.0 END AS r, n3_3 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'pop_density' AS col_b, CASE WHEN n3_4 >= 2 AND va3_4 > 0 AND vb3_4 > 0 THEN greatest(-1.0, least(1.0, c3_4 / sqrt(va3_4 * vb3_4))) END AS r, n3_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pct_car' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n3_5 >= 2 AND va3_5 > 0 AND vb3_5 > 0 THEN greatest(-1.0, least(1.0, c3_5 / sqrt(va3_5 * vb3_5))) END AS r, n3_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_4 >= 2 AND va0_4 > 0 AND vb0_4 > 0 THEN greatest(-1.0, least(1.0, c0_4 / sqrt(va0_4 * vb0_4))) END AS r, n0_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n1_4 >= 2 AND va1_4 > 0 AND vb1_4 > 0 THEN greatest(-1.0, least(1.0, c1_4 / sqrt(va1_4 * vb1_4))) END AS r, n1_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'renter_share' AS col_b, CASE WHEN n2_4 >= 2 AND va2_4 > 0 AND vb2_4 > 0 THEN greatest(-1.0, least(1.0, c2_4 / sqrt(va2_4 * vb2_4))) END AS r, n2_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'pct_car' AS col_b, CASE WHEN n3_4 >= 2 AND va3_4 > 0 AND vb3_4 > 0 THEN greatest(-1.0, least(1.0, c3_4 / sqrt(va3_4 * vb3_4))) END AS r, n3_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'pop_density' AS col_b, CASE WHEN n4_4 >= 2 AND va4_4 > 0 THEN 1.0 END AS r, n4_4 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'pop_density' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n4_5 >= 2 AND va4_5 > 0 AND vb4_5 > 0 THEN greatest(-1.0, least(1.0, c4_5 / sqrt(va4_5 * vb4_5))) END AS r, n4_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'rent_to_income' AS col_b, CASE WHEN n0_5 >= 2 AND va0_5 > 0 AND vb0_5 > 0 THEN greatest(-1.0, least(1.0, c0_5 / sqrt(va0_5 * vb0_5))) END AS r, n0_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN n1_5 >= 2 AND va1_5 > 0 AND vb1_5 > 0 THEN greatest(-1.0, least(1.0, c1_5 / sqrt(va1_5 * vb1_5))) END AS r, n1_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'renter_share' AS col_b, CASE WHEN n2_5 >= 2 AND va2_5 > 0 AND vb2_5 > 0 THEN greatest(-1.0, least(1.0, c2_5 / sqrt(va2_5 * vb2_5))) END AS r, n2_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'pct_car' AS col_b, CASE WHEN n3_5 >= 2 AND va3_5 > 0 AND vb3_5 > 0 THEN greatest(-1.0, least(1.0, c3_5 / sqrt(va3_5 * vb3_5))) END AS r, n3_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'pop_density' AS col_b, CASE WHEN n4_5 >= 2 AND va4_5 > 0 AND vb4_5 > 0 THEN greatest(-1.0, least(1.0, c4_5 / sqrt(va4_5 * vb4_5))) END AS r, n4_5 AS n_pairs FROM a
UNION ALL SELECT metro_key, period, 'stops_per_km2' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN n5_5 >= 2 AND va5_5 > 0 THEN 1.0 END AS r, n5_5 AS n_pairs FROM a
