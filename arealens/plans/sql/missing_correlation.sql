WITH a AS (SELECT metro_key,
  var_pop(CAST(zori IS NULL AS DOUBLE)) AS v0,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(rent_to_income IS NULL AS DOUBLE)) AS c0_1,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(commute_min_proxy IS NULL AS DOUBLE)) AS c0_2,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(ttw_total IS NULL AS DOUBLE)) AS c0_3,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(stops_per_km2 IS NULL AS DOUBLE)) AS c0_4,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(renter_share IS NULL AS DOUBLE)) AS c0_5,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c0_6,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c0_7,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c0_8,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c0_9,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c0_10,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c0_11,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c0_12,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c0_13,
  covar_pop(CAST(zori IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c0_14,
  var_pop(CAST(rent_to_income IS NULL AS DOUBLE)) AS v1,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(commute_min_proxy IS NULL AS DOUBLE)) AS c1_2,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(ttw_total IS NULL AS DOUBLE)) AS c1_3,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(stops_per_km2 IS NULL AS DOUBLE)) AS c1_4,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(renter_share IS NULL AS DOUBLE)) AS c1_5,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c1_6,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c1_7,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c1_8,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c1_9,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c1_10,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c1_11,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c1_12,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c1_13,
  covar_pop(CAST(rent_to_income IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c1_14,
  var_pop(CAST(commute_min_proxy IS NULL AS DOUBLE)) AS v2,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(ttw_total IS NULL AS DOUBLE)) AS c2_3,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(stops_per_km2 IS NULL AS DOUBLE)) AS c2_4,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(renter_share IS NULL AS DOUBLE)) AS c2_5,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c2_6,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c2_7,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c2_8,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c2_9,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c2_10,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c2_11,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c2_12,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c2_13,
  covar_pop(CAST(commute_min_proxy IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c2_14,
  var_pop(CAST(ttw_total IS NULL AS DOUBLE)) AS v3,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(stops_per_km2 IS NULL AS DOUBLE)) AS c3_4,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(renter_share IS NULL AS DOUBLE)) AS c3_5,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c3_6,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c3_7,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c3_8,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c3_9,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c3_10,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c3_11,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c3_12,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c3_13,
  covar_pop(CAST(ttw_total IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c3_14,
  var_pop(CAST(stops_per_km2 IS NULL AS DOUBLE)) AS v4,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(renter_share IS NULL AS DOUBLE)) AS c4_5,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c4_6,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c4_7,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c4_8,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c4_9,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c4_10,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c4_11,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c4_12,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c4_13,
  covar_pop(CAST(stops_per_km2 IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c4_14,
  var_pop(CAST(renter_share IS NULL AS DOUBLE)) AS v5,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pop_density IS NULL AS DOUBLE)) AS c5_6,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c5_7,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c5_8,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c5_9,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c5_10,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c5_11,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c5_12,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c5_13,
  covar_pop(CAST(renter_share IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c5_14,
  var_pop(CAST(pop_density IS NULL AS DOUBLE)) AS v6,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(pct_car IS NULL AS DOUBLE)) AS c6_7,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c6_8,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c6_9,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c6_10,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c6_11,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c6_12,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c6_13,
  covar_pop(CAST(pop_density IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c6_14,
  var_pop(CAST(pct_car IS NULL AS DOUBLE)) AS v7,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(pct_transit IS NULL AS DOUBLE)) AS c7_8,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c7_9,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c7_10,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c7_11,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c7_12,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c7_13,
  covar_pop(CAST(pct_car IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c7_14,
  var_pop(CAST(pct_transit IS NULL AS DOUBLE)) AS v8,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(pct_white IS NULL AS DOUBLE)) AS c8_9,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c8_10,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c8_11,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c8_12,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c8_13,
  covar_pop(CAST(pct_transit IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c8_14,
  var_pop(CAST(pct_white IS NULL AS DOUBLE)) AS v9,
  covar_pop(CAST(pct_white IS NULL AS DOUBLE), CAST(pct_black IS NULL AS DOUBLE)) AS c9_10,
  covar_pop(CAST(pct_white IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c9_11,
  covar_pop(CAST(pct_white IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c9_12,
  covar_pop(CAST(pct_white IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c9_13,
  covar_pop(CAST(pct_white IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c9_14,
  var_pop(CAST(pct_black IS NULL AS DOUBLE)) AS v10,
  covar_pop(CAST(pct_black IS NULL AS DOUBLE), CAST(pct_hispanic IS NULL AS DOUBLE)) AS c10_11,
  covar_pop(CAST(pct_black IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c10_12,
  covar_pop(CAST(pct_black IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c10_13,
  covar_pop(CAST(pct_black IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c10_14,
  var_pop(CAST(pct_hispanic IS NULL AS DOUBLE)) AS v11,
  covar_pop(CAST(pct_hispanic IS NULL AS DOUBLE), CAST(total_pop IS NULL AS DOUBLE)) AS c11_12,
  covar_pop(CAST(pct_hispanic IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c11_13,
  covar_pop(CAST(pct_hispanic IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c11_14,
  var_pop(CAST(total_pop IS NULL AS DOUBLE)) AS v12,
  covar_pop(CAST(total_pop IS NULL AS DOUBLE), CAST(median_income IS NULL AS DOUBLE)) AS c12_13,
  covar_pop(CAST(total_pop IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c12_14,
  var_pop(CAST(median_income IS NULL AS DOUBLE)) AS v13,
  covar_pop(CAST(median_income IS NULL AS DOUBLE), CAST(income_segment IS NULL AS DOUBLE)) AS c13_14,
  var_pop(CAST(income_segment IS NULL AS DOUBLE)) AS v14
  FROM {clean} c GROUP BY metro_key)
SELECT metro_key, 'zori' AS col_a, 'zori' AS col_b, CASE WHEN v0 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v0 > 0 AND v1 > 0 THEN c0_1 / sqrt(v0 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v0 > 0 AND v2 > 0 THEN c0_2 / sqrt(v0 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'ttw_total' AS col_b, CASE WHEN v0 > 0 AND v3 > 0 THEN c0_3 / sqrt(v0 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v0 > 0 AND v4 > 0 THEN c0_4 / sqrt(v0 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'renter_share' AS col_b, CASE WHEN v0 > 0 AND v5 > 0 THEN c0_5 / sqrt(v0 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pop_density' AS col_b, CASE WHEN v0 > 0 AND v6 > 0 THEN c0_6 / sqrt(v0 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pct_car' AS col_b, CASE WHEN v0 > 0 AND v7 > 0 THEN c0_7 / sqrt(v0 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pct_transit' AS col_b, CASE WHEN v0 > 0 AND v8 > 0 THEN c0_8 / sqrt(v0 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pct_white' AS col_b, CASE WHEN v0 > 0 AND v9 > 0 THEN c0_9 / sqrt(v0 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pct_black' AS col_b, CASE WHEN v0 > 0 AND v10 > 0 THEN c0_10 / sqrt(v0 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v0 > 0 AND v11 > 0 THEN c0_11 / sqrt(v0 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'total_pop' AS col_b, CASE WHEN v0 > 0 AND v12 > 0 THEN c0_12 / sqrt(v0 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'median_income' AS col_b, CASE WHEN v0 > 0 AND v13 > 0 THEN c0_13 / sqrt(v0 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'zori' AS col_a, 'income_segment' AS col_b, CASE WHEN v0 > 0 AND v14 > 0 THEN c0_14 / sqrt(v0 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'zori' AS col_b, CASE WHEN v1 > 0 AND v0 > 0 THEN c0_1 / sqrt(v1 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v1 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v1 > 0 AND v2 > 0 THEN c1_2 / sqrt(v1 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'ttw_total' AS col_b, CASE WHEN v1 > 0 AND v3 > 0 THEN c1_3 / sqrt(v1 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v1 > 0 AND v4 > 0 THEN c1_4 / sqrt(v1 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'renter_share' AS col_b, CASE WHEN v1 > 0 AND v5 > 0 THEN c1_5 / sqrt(v1 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pop_density' AS col_b, CASE WHEN v1 > 0 AND v6 > 0 THEN c1_6 / sqrt(v1 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pct_car' AS col_b, CASE WHEN v1 > 0 AND v7 > 0 THEN c1_7 / sqrt(v1 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pct_transit' AS col_b, CASE WHEN v1 > 0 AND v8 > 0 THEN c1_8 / sqrt(v1 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pct_white' AS col_b, CASE WHEN v1 > 0 AND v9 > 0 THEN c1_9 / sqrt(v1 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pct_black' AS col_b, CASE WHEN v1 > 0 AND v10 > 0 THEN c1_10 / sqrt(v1 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v1 > 0 AND v11 > 0 THEN c1_11 / sqrt(v1 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'total_pop' AS col_b, CASE WHEN v1 > 0 AND v12 > 0 THEN c1_12 / sqrt(v1 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'median_income' AS col_b, CASE WHEN v1 > 0 AND v13 > 0 THEN c1_13 / sqrt(v1 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS col_a, 'income_segment' AS col_b, CASE WHEN v1 > 0 AND v14 > 0 THEN c1_14 / sqrt(v1 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'zori' AS col_b, CASE WHEN v2 > 0 AND v0 > 0 THEN c0_2 / sqrt(v2 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v2 > 0 AND v1 > 0 THEN c1_2 / sqrt(v2 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v2 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'ttw_total' AS col_b, CASE WHEN v2 > 0 AND v3 > 0 THEN c2_3 / sqrt(v2 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v2 > 0 AND v4 > 0 THEN c2_4 / sqrt(v2 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'renter_share' AS col_b, CASE WHEN v2 > 0 AND v5 > 0 THEN c2_5 / sqrt(v2 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pop_density' AS col_b, CASE WHEN v2 > 0 AND v6 > 0 THEN c2_6 / sqrt(v2 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pct_car' AS col_b, CASE WHEN v2 > 0 AND v7 > 0 THEN c2_7 / sqrt(v2 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pct_transit' AS col_b, CASE WHEN v2 > 0 AND v8 > 0 THEN c2_8 / sqrt(v2 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pct_white' AS col_b, CASE WHEN v2 > 0 AND v9 > 0 THEN c2_9 / sqrt(v2 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pct_black' AS col_b, CASE WHEN v2 > 0 AND v10 > 0 THEN c2_10 / sqrt(v2 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v2 > 0 AND v11 > 0 THEN c2_11 / sqrt(v2 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'total_pop' AS col_b, CASE WHEN v2 > 0 AND v12 > 0 THEN c2_12 / sqrt(v2 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'median_income' AS col_b, CASE WHEN v2 > 0 AND v13 > 0 THEN c2_13 / sqrt(v2 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS col_a, 'income_segment' AS col_b, CASE WHEN v2 > 0 AND v14 > 0 THEN c2_14 / sqrt(v2 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'zori' AS col_b, CASE WHEN v3 > 0 AND v0 > 0 THEN c0_3 / sqrt(v3 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v3 > 0 AND v1 > 0 THEN c1_3 / sqrt(v3 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v3 > 0 AND v2 > 0 THEN c2_3 / sqrt(v3 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'ttw_total' AS col_b, CASE WHEN v3 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v3 > 0 AND v4 > 0 THEN c3_4 / sqrt(v3 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'renter_share' AS col_b, CASE WHEN v3 > 0 AND v5 > 0 THEN c3_5 / sqrt(v3 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pop_density' AS col_b, CASE WHEN v3 > 0 AND v6 > 0 THEN c3_6 / sqrt(v3 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pct_car' AS col_b, CASE WHEN v3 > 0 AND v7 > 0 THEN c3_7 / sqrt(v3 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pct_transit' AS col_b, CASE WHEN v3 > 0 AND v8 > 0 THEN c3_8 / sqrt(v3 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pct_white' AS col_b, CASE WHEN v3 > 0 AND v9 > 0 THEN c3_9 / sqrt(v3 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pct_black' AS col_b, CASE WHEN v3 > 0 AND v10 > 0 THEN c3_10 / sqrt(v3 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v3 > 0 AND v11 > 0 THEN c3_11 / sqrt(v3 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'total_pop' AS col_b, CASE WHEN v3 > 0 AND v12 > 0 THEN c3_12 / sqrt(v3 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'median_income' AS col_b, CASE WHEN v3 > 0 AND v13 > 0 THEN c3_13 / sqrt(v3 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS col_a, 'income_segment' AS col_b, CASE WHEN v3 > 0 AND v14 > 0 THEN c3_14 / sqrt(v3 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'zori' AS col_b, CASE WHEN v4 > 0 AND v0 > 0 THEN c0_4 / sqrt(v4 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v4 > 0 AND v1 > 0 THEN c1_4 / sqrt(v4 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v4 > 0 AND v2 > 0 THEN c2_4 / sqrt(v4 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'ttw_total' AS col_b, CASE WHEN v4 > 0 AND v3 > 0 THEN c3_4 / sqrt(v4 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v4 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'renter_share' AS col_b, CASE WHEN v4 > 0 AND v5 > 0 THEN c4_5 / sqrt(v4 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pop_density' AS col_b, CASE WHEN v4 > 0 AND v6 > 0 THEN c4_6 / sqrt(v4 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pct_car' AS col_b, CASE WHEN v4 > 0 AND v7 > 0 THEN c4_7 / sqrt(v4 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pct_transit' AS col_b, CASE WHEN v4 > 0 AND v8 > 0 THEN c4_8 / sqrt(v4 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pct_white' AS col_b, CASE WHEN v4 > 0 AND v9 > 0 THEN c4_9 / sqrt(v4 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pct_black' AS col_b, CASE WHEN v4 > 0 AND v10 > 0 THEN c4_10 / sqrt(v4 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v4 > 0 AND v11 > 0 THEN c4_11 / sqrt(v4 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'total_pop' AS col_b, CASE WHEN v4 > 0 AND v12 > 0 THEN c4_12 / sqrt(v4 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'median_income' AS col_b, CASE WHEN v4 > 0 AND v13 > 0 THEN c4_13 / sqrt(v4 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS col_a, 'income_segment' AS col_b, CASE WHEN v4 > 0 AND v14 > 0 THEN c4_14 / sqrt(v4 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'zori' AS col_b, CASE WHEN v5 > 0 AND v0 > 0 THEN c0_5 / sqrt(v5 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v5 > 0 AND v1 > 0 THEN c1_5 / sqrt(v5 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v5 > 0 AND v2 > 0 THEN c2_5 / sqrt(v5 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'ttw_total' AS col_b, CASE WHEN v5 > 0 AND v3 > 0 THEN c3_5 / sqrt(v5 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v5 > 0 AND v4 > 0 THEN c4_5 / sqrt(v5 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'renter_share' AS col_b, CASE WHEN v5 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pop_density' AS col_b, CASE WHEN v5 > 0 AND v6 > 0 THEN c5_6 / sqrt(v5 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pct_car' AS col_b, CASE WHEN v5 > 0 AND v7 > 0 THEN c5_7 / sqrt(v5 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pct_transit' AS col_b, CASE WHEN v5 > 0 AND v8 > 0 THEN c5_8 / sqrt(v5 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pct_white' AS col_b, CASE WHEN v5 > 0 AND v9 > 0 THEN c5_9 / sqrt(v5 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pct_black' AS col_b, CASE WHEN v5 > 0 AND v10 > 0 THEN c5_10 / sqrt(v5 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v5 > 0 AND v11 > 0 THEN c5_11 / sqrt(v5 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'total_pop' AS col_b, CASE WHEN v5 > 0 AND v12 > 0 THEN c5_12 / sqrt(v5 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'median_income' AS col_b, CASE WHEN v5 > 0 AND v13 > 0 THEN c5_13 / sqrt(v5 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'renter_share' AS col_a, 'income_segment' AS col_b, CASE WHEN v5 > 0 AND v14 > 0 THEN c5_14 / sqrt(v5 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'zori' AS col_b, CASE WHEN v6 > 0 AND v0 > 0 THEN c0_6 / sqrt(v6 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v6 > 0 AND v1 > 0 THEN c1_6 / sqrt(v6 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v6 > 0 AND v2 > 0 THEN c2_6 / sqrt(v6 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'ttw_total' AS col_b, CASE WHEN v6 > 0 AND v3 > 0 THEN c3_6 / sqrt(v6 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v6 > 0 AND v4 > 0 THEN c4_6 / sqrt(v6 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'renter_share' AS col_b, CASE WHEN v6 > 0 AND v5 > 0 THEN c5_6 / sqrt(v6 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pop_density' AS col_b, CASE WHEN v6 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pct_car' AS col_b, CASE WHEN v6 > 0 AND v7 > 0 THEN c6_7 / sqrt(v6 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pct_transit' AS col_b, CASE WHEN v6 > 0 AND v8 > 0 THEN c6_8 / sqrt(v6 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pct_white' AS col_b, CASE WHEN v6 > 0 AND v9 > 0 THEN c6_9 / sqrt(v6 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pct_black' AS col_b, CASE WHEN v6 > 0 AND v10 > 0 THEN c6_10 / sqrt(v6 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v6 > 0 AND v11 > 0 THEN c6_11 / sqrt(v6 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'total_pop' AS col_b, CASE WHEN v6 > 0 AND v12 > 0 THEN c6_12 / sqrt(v6 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'median_income' AS col_b, CASE WHEN v6 > 0 AND v13 > 0 THEN c6_13 / sqrt(v6 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pop_density' AS col_a, 'income_segment' AS col_b, CASE WHEN v6 > 0 AND v14 > 0 THEN c6_14 / sqrt(v6 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'zori' AS col_b, CASE WHEN v7 > 0 AND v0 > 0 THEN c0_7 / sqrt(v7 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v7 > 0 AND v1 > 0 THEN c1_7 / sqrt(v7 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v7 > 0 AND v2 > 0 THEN c2_7 / sqrt(v7 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'ttw_total' AS col_b, CASE WHEN v7 > 0 AND v3 > 0 THEN c3_7 / sqrt(v7 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v7 > 0 AND v4 > 0 THEN c4_7 / sqrt(v7 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'renter_share' AS col_b, CASE WHEN v7 > 0 AND v5 > 0 THEN c5_7 / sqrt(v7 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pop_density' AS col_b, CASE WHEN v7 > 0 AND v6 > 0 THEN c6_7 / sqrt(v7 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pct_car' AS col_b, CASE WHEN v7 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pct_transit' AS col_b, CASE WHEN v7 > 0 AND v8 > 0 THEN c7_8 / sqrt(v7 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pct_white' AS col_b, CASE WHEN v7 > 0 AND v9 > 0 THEN c7_9 / sqrt(v7 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pct_black' AS col_b, CASE WHEN v7 > 0 AND v10 > 0 THEN c7_10 / sqrt(v7 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v7 > 0 AND v11 > 0 THEN c7_11 / sqrt(v7 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'total_pop' AS col_b, CASE WHEN v7 > 0 AND v12 > 0 THEN c7_12 / sqrt(v7 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'median_income' AS col_b, CASE WHEN v7 > 0 AND v13 > 0 THEN c7_13 / sqrt(v7 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_car' AS col_a, 'income_segment' AS col_b, CASE WHEN v7 > 0 AND v14 > 0 THEN c7_14 / sqrt(v7 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'zori' AS col_b, CASE WHEN v8 > 0 AND v0 > 0 THEN c0_8 / sqrt(v8 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v8 > 0 AND v1 > 0 THEN c1_8 / sqrt(v8 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v8 > 0 AND v2 > 0 THEN c2_8 / sqrt(v8 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'ttw_total' AS col_b, CASE WHEN v8 > 0 AND v3 > 0 THEN c3_8 / sqrt(v8 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v8 > 0 AND v4 > 0 THEN c4_8 / sqrt(v8 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'renter_share' AS col_b, CASE WHEN v8 > 0 AND v5 > 0 THEN c5_8 / sqrt(v8 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pop_density' AS col_b, CASE WHEN v8 > 0 AND v6 > 0 THEN c6_8 / sqrt(v8 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pct_car' AS col_b, CASE WHEN v8 > 0 AND v7 > 0 THEN c7_8 / sqrt(v8 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pct_transit' AS col_b, CASE WHEN v8 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pct_white' AS col_b, CASE WHEN v8 > 0 AND v9 > 0 THEN c8_9 / sqrt(v8 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pct_black' AS col_b, CASE WHEN v8 > 0 AND v10 > 0 THEN c8_10 / sqrt(v8 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v8 > 0 AND v11 > 0 THEN c8_11 / sqrt(v8 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'total_pop' AS col_b, CASE WHEN v8 > 0 AND v12 > 0 THEN c8_12 / sqrt(v8 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'median_income' AS col_b, CASE WHEN v8 > 0 AND v13 > 0 THEN c8_13 / sqrt(v8 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS col_a, 'income_segment' AS col_b, CASE WHEN v8 > 0 AND v14 > 0 THEN c8_14 / sqrt(v8 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'zori' AS col_b, CASE WHEN v9 > 0 AND v0 > 0 THEN c0_9 / sqrt(v9 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v9 > 0 AND v1 > 0 THEN c1_9 / sqrt(v9 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v9 > 0 AND v2 > 0 THEN c2_9 / sqrt(v9 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'ttw_total' AS col_b, CASE WHEN v9 > 0 AND v3 > 0 THEN c3_9 / sqrt(v9 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v9 > 0 AND v4 > 0 THEN c4_9 / sqrt(v9 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'renter_share' AS col_b, CASE WHEN v9 > 0 AND v5 > 0 THEN c5_9 / sqrt(v9 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pop_density' AS col_b, CASE WHEN v9 > 0 AND v6 > 0 THEN c6_9 / sqrt(v9 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pct_car' AS col_b, CASE WHEN v9 > 0 AND v7 > 0 THEN c7_9 / sqrt(v9 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pct_transit' AS col_b, CASE WHEN v9 > 0 AND v8 > 0 THEN c8_9 / sqrt(v9 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pct_white' AS col_b, CASE WHEN v9 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pct_black' AS col_b, CASE WHEN v9 > 0 AND v10 > 0 THEN c9_10 / sqrt(v9 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v9 > 0 AND v11 > 0 THEN c9_11 / sqrt(v9 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'total_pop' AS col_b, CASE WHEN v9 > 0 AND v12 > 0 THEN c9_12 / sqrt(v9 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'median_income' AS col_b, CASE WHEN v9 > 0 AND v13 > 0 THEN c9_13 / sqrt(v9 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_white' AS col_a, 'income_segment' AS col_b, CASE WHEN v9 > 0 AND v14 > 0 THEN c9_14 / sqrt(v9 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'zori' AS col_b, CASE WHEN v10 > 0 AND v0 > 0 THEN c0_10 / sqrt(v10 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v10 > 0 AND v1 > 0 THEN c1_10 / sqrt(v10 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v10 > 0 AND v2 > 0 THEN c2_10 / sqrt(v10 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'ttw_total' AS col_b, CASE WHEN v10 > 0 AND v3 > 0 THEN c3_10 / sqrt(v10 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v10 > 0 AND v4 > 0 THEN c4_10 / sqrt(v10 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'renter_share' AS col_b, CASE WHEN v10 > 0 AND v5 > 0 THEN c5_10 / sqrt(v10 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pop_density' AS col_b, CASE WHEN v10 > 0 AND v6 > 0 THEN c6_10 / sqrt(v10 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pct_car' AS col_b, CASE WHEN v10 > 0 AND v7 > 0 THEN c7_10 / sqrt(v10 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pct_transit' AS col_b, CASE WHEN v10 > 0 AND v8 > 0 THEN c8_10 / sqrt(v10 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pct_white' AS col_b, CASE WHEN v10 > 0 AND v9 > 0 THEN c9_10 / sqrt(v10 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pct_black' AS col_b, CASE WHEN v10 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v10 > 0 AND v11 > 0 THEN c10_11 / sqrt(v10 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'total_pop' AS col_b, CASE WHEN v10 > 0 AND v12 > 0 THEN c10_12 / sqrt(v10 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'median_income' AS col_b, CASE WHEN v10 > 0 AND v13 > 0 THEN c10_13 / sqrt(v10 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_black' AS col_a, 'income_segment' AS col_b, CASE WHEN v10 > 0 AND v14 > 0 THEN c10_14 / sqrt(v10 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'zori' AS col_b, CASE WHEN v11 > 0 AND v0 > 0 THEN c0_11 / sqrt(v11 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v11 > 0 AND v1 > 0 THEN c1_11 / sqrt(v11 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v11 > 0 AND v2 > 0 THEN c2_11 / sqrt(v11 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'ttw_total' AS col_b, CASE WHEN v11 > 0 AND v3 > 0 THEN c3_11 / sqrt(v11 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v11 > 0 AND v4 > 0 THEN c4_11 / sqrt(v11 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'renter_share' AS col_b, CASE WHEN v11 > 0 AND v5 > 0 THEN c5_11 / sqrt(v11 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pop_density' AS col_b, CASE WHEN v11 > 0 AND v6 > 0 THEN c6_11 / sqrt(v11 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pct_car' AS col_b, CASE WHEN v11 > 0 AND v7 > 0 THEN c7_11 / sqrt(v11 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pct_transit' AS col_b, CASE WHEN v11 > 0 AND v8 > 0 THEN c8_11 / sqrt(v11 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pct_white' AS col_b, CASE WHEN v11 > 0 AND v9 > 0 THEN c9_11 / sqrt(v11 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pct_black' AS col_b, CASE WHEN v11 > 0 AND v10 > 0 THEN c10_11 / sqrt(v11 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v11 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'total_pop' AS col_b, CASE WHEN v11 > 0 AND v12 > 0 THEN c11_12 / sqrt(v11 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'median_income' AS col_b, CASE WHEN v11 > 0 AND v13 > 0 THEN c11_13 / sqrt(v11 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS col_a, 'income_segment' AS col_b, CASE WHEN v11 > 0 AND v14 > 0 THEN c11_14 / sqrt(v11 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'zori' AS col_b, CASE WHEN v12 > 0 AND v0 > 0 THEN c0_12 / sqrt(v12 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v12 > 0 AND v1 > 0 THEN c1_12 / sqrt(v12 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v12 > 0 AND v2 > 0 THEN c2_12 / sqrt(v12 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'ttw_total' AS col_b, CASE WHEN v12 > 0 AND v3 > 0 THEN c3_12 / sqrt(v12 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v12 > 0 AND v4 > 0 THEN c4_12 / sqrt(v12 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'renter_share' AS col_b, CASE WHEN v12 > 0 AND v5 > 0 THEN c5_12 / sqrt(v12 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pop_density' AS col_b, CASE WHEN v12 > 0 AND v6 > 0 THEN c6_12 / sqrt(v12 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pct_car' AS col_b, CASE WHEN v12 > 0 AND v7 > 0 THEN c7_12 / sqrt(v12 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pct_transit' AS col_b, CASE WHEN v12 > 0 AND v8 > 0 THEN c8_12 / sqrt(v12 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pct_white' AS col_b, CASE WHEN v12 > 0 AND v9 > 0 THEN c9_12 / sqrt(v12 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pct_black' AS col_b, CASE WHEN v12 > 0 AND v10 > 0 THEN c10_12 / sqrt(v12 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v12 > 0 AND v11 > 0 THEN c11_12 / sqrt(v12 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'total_pop' AS col_b, CASE WHEN v12 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'median_income' AS col_b, CASE WHEN v12 > 0 AND v13 > 0 THEN c12_13 / sqrt(v12 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'total_pop' AS col_a, 'income_segment' AS col_b, CASE WHEN v12 > 0 AND v14 > 0 THEN c12_14 / sqrt(v12 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'zori' AS col_b, CASE WHEN v13 > 0 AND v0 > 0 THEN c0_13 / sqrt(v13 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v13 > 0 AND v1 > 0 THEN c1_13 / sqrt(v13 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v13 > 0 AND v2 > 0 THEN c2_13 / sqrt(v13 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'ttw_total' AS col_b, CASE WHEN v13 > 0 AND v3 > 0 THEN c3_13 / sqrt(v13 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v13 > 0 AND v4 > 0 THEN c4_13 / sqrt(v13 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'renter_share' AS col_b, CASE WHEN v13 > 0 AND v5 > 0 THEN c5_13 / sqrt(v13 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pop_density' AS col_b, CASE WHEN v13 > 0 AND v6 > 0 THEN c6_13 / sqrt(v13 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pct_car' AS col_b, CASE WHEN v13 > 0 AND v7 > 0 THEN c7_13 / sqrt(v13 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pct_transit' AS col_b, CASE WHEN v13 > 0 AND v8 > 0 THEN c8_13 / sqrt(v13 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pct_white' AS col_b, CASE WHEN v13 > 0 AND v9 > 0 THEN c9_13 / sqrt(v13 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pct_black' AS col_b, CASE WHEN v13 > 0 AND v10 > 0 THEN c10_13 / sqrt(v13 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v13 > 0 AND v11 > 0 THEN c11_13 / sqrt(v13 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'total_pop' AS col_b, CASE WHEN v13 > 0 AND v12 > 0 THEN c12_13 / sqrt(v13 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'median_income' AS col_b, CASE WHEN v13 > 0 THEN 1.0 END AS r FROM a
UNION ALL SELECT metro_key, 'median_income' AS col_a, 'income_segment' AS col_b, CASE WHEN v13 > 0 AND v14 > 0 THEN c13_14 / sqrt(v13 * v14) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'zori' AS col_b, CASE WHEN v14 > 0 AND v0 > 0 THEN c0_14 / sqrt(v14 * v0) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'rent_to_income' AS col_b, CASE WHEN v14 > 0 AND v1 > 0 THEN c1_14 / sqrt(v14 * v1) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'commute_min_proxy' AS col_b, CASE WHEN v14 > 0 AND v2 > 0 THEN c2_14 / sqrt(v14 * v2) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'ttw_total' AS col_b, CASE WHEN v14 > 0 AND v3 > 0 THEN c3_14 / sqrt(v14 * v3) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'stops_per_km2' AS col_b, CASE WHEN v14 > 0 AND v4 > 0 THEN c4_14 / sqrt(v14 * v4) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'renter_share' AS col_b, CASE WHEN v14 > 0 AND v5 > 0 THEN c5_14 / sqrt(v14 * v5) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pop_density' AS col_b, CASE WHEN v14 > 0 AND v6 > 0 THEN c6_14 / sqrt(v14 * v6) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pct_car' AS col_b, CASE WHEN v14 > 0 AND v7 > 0 THEN c7_14 / sqrt(v14 * v7) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pct_transit' AS col_b, CASE WHEN v14 > 0 AND v8 > 0 THEN c8_14 / sqrt(v14 * v8) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pct_white' AS col_b, CASE WHEN v14 > 0 AND v9 > 0 THEN c9_14 / sqrt(v14 * v9) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pct_black' AS col_b, CASE WHEN v14 > 0 AND v10 > 0 THEN c10_14 / sqrt(v14 * v10) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'pct_hispanic' AS col_b, CASE WHEN v14 > 0 AND v11 > 0 THEN c11_14 / sqrt(v14 * v11) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'total_pop' AS col_b, CASE WHEN v14 > 0 AND v12 > 0 THEN c12_14 / sqrt(v14 * v12) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'median_income' AS col_b, CASE WHEN v14 > 0 AND v13 > 0 THEN c13_14 / sqrt(v14 * v13) END AS r FROM a
UNION ALL SELECT metro_key, 'income_segment' AS col_a, 'income_segment' AS col_b, CASE WHEN v14 > 0 THEN 1.0 END AS r FROM a
