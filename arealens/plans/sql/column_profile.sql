WITH a AS (SELECT count(*) AS n,
  count(metro_key) AS nn0, count(DISTINCT metro_key) AS nu0,
  count(zcta) AS nn1, count(DISTINCT zcta) AS nu1,
  count(period) AS nn2, count(DISTINCT period) AS nu2,
  count(batch_id) AS nn3, count(DISTINCT batch_id) AS nu3,
  avg(batch_id) AS mean3, CASE WHEN count(batch_id) >= 2 THEN stddev_samp(batch_id) END AS std3, min(batch_id) AS min3, quantile_cont(batch_id, 0.25) AS q25_3, quantile_cont(batch_id, 0.5) AS q50_3, quantile_cont(batch_id, 0.75) AS q75_3, max(batch_id) AS max3,
  count(ingested_at) AS nn4, count(DISTINCT ingested_at) AS nu4,
  count(zori) AS nn5, count(DISTINCT zori) AS nu5,
  avg(zori) AS mean5, CASE WHEN count(zori) >= 2 THEN stddev_samp(zori) END AS std5, min(zori) AS min5, quantile_cont(zori, 0.25) AS q25_5, quantile_cont(zori, 0.5) AS q50_5, quantile_cont(zori, 0.75) AS q75_5, max(zori) AS max5,
  count(rent_to_income) AS nn6, count(DISTINCT rent_to_income) AS nu6,
  avg(rent_to_income) AS mean6, CASE WHEN count(rent_to_income) >= 2 THEN stddev_samp(rent_to_income) END AS std6, min(rent_to_income) AS min6, quantile_cont(rent_to_income, 0.25) AS q25_6, quantile_cont(rent_to_income, 0.5) AS q50_6, quantile_cont(rent_to_income, 0.75) AS q75_6, max(rent_to_income) AS max6,
  count(long45_share) AS nn7, count(DISTINCT long45_share) AS nu7,
  avg(long45_share) AS mean7, CASE WHEN count(long45_share) >= 2 THEN stddev_samp(long45_share) END AS std7, min(long45_share) AS min7, quantile_cont(long45_share, 0.25) AS q25_7, quantile_cont(long45_share, 0.5) AS q50_7, quantile_cont(long45_share, 0.75) AS q75_7, max(long45_share) AS max7,
  count(long60_share) AS nn8, count(DISTINCT long60_share) AS nu8,
  avg(long60_share) AS mean8, CASE WHEN count(long60_share) >= 2 THEN stddev_samp(long60_share) END AS std8, min(long60_share) AS min8, quantile_cont(long60_share, 0.25) AS q25_8, quantile_cont(long60_share, 0.5) AS q50_8, quantile_cont(long60_share, 0.75) AS q75_8, max(long60_share) AS max8,
  count(commute_min_proxy) AS nn9, count(DISTINCT commute_min_proxy) AS nu9,
  avg(commute_min_proxy) AS mean9, CASE WHEN count(commute_min_proxy) >= 2 THEN stddev_samp(commute_min_proxy) END AS std9, min(commute_min_proxy) AS min9, quantile_cont(commute_min_proxy, 0.25) AS q25_9, quantile_cont(commute_min_proxy, 0.5) AS q50_9, quantile_cont(commute_min_proxy, 0.75) AS q75_9, max(commute_min_proxy) AS max9,
  count(ttw_total) AS nn10, count(DISTINCT ttw_total) AS nu10,
  avg(ttw_total) AS mean10, CASE WHEN count(ttw_total) >= 2 THEN stddev_samp(ttw_total) END AS std10, min(ttw_total) AS min10, quantile_cont(ttw_total, 0.25) AS q25_10, quantile_cont(ttw_total, 0.5) AS q50_10, quantile_cont(ttw_total, 0.75) AS q75_10, max(ttw_total) AS max10,
  count(stops_per_km2) AS nn11, count(DISTINCT stops_per_km2) AS nu11,
  avg(stops_per_km2) AS mean11, CASE WHEN count(stops_per_km2) >= 2 THEN stddev_samp(stops_per_km2) END AS std11, min(stops_per_km2) AS min11, quantile_cont(stops_per_km2, 0.25) AS q25_11, quantile_cont(stops_per_km2, 0.5) AS q50_11, quantile_cont(stops_per_km2, 0.75) AS q75_11, max(stops_per_km2) AS max11,
  count(renter_share) AS nn12, count(DISTINCT renter_share) AS nu12,
  avg(renter_share) AS mean12, CASE WHEN count(renter_share) >= 2 THEN stddev_samp(renter_share) END AS std12, min(renter_share) AS min12, quantile_cont(renter_share, 0.25) AS q25_12, quantile_cont(renter_share, 0.5) AS q50_12, quantile_cont(renter_share, 0.75) AS q75_12, max(renter_share) AS max12,
  count(pop_density) AS nn13, count(DISTINCT pop_density) AS nu13,
  avg(pop_density) AS mean13, CASE WHEN count(pop_density) >= 2 THEN stddev_samp(pop_density) END AS std13, min(pop_density) AS min13, quantile_cont(pop_density, 0.25) AS q25_13, quantile_cont(pop_density, 0.5) AS q50_13, quantile_cont(pop_density, 0.75) AS q75_13, max(pop_density) AS max13,
  count(pct_rent_burden_30) AS nn14, count(DISTINCT pct_rent_burden_30) AS nu14,
  avg(pct_rent_burden_30) AS mean14, CASE WHEN count(pct_rent_burden_30) >= 2 THEN stddev_samp(pct_rent_burden_30) END AS std14, min(pct_rent_burden_30) AS min14, quantile_cont(pct_rent_burden_30, 0.25) AS q25_14, quantile_cont(pct_rent_burden_30, 0.5) AS q50_14, quantile_cont(pct_rent_burden_30, 0.75) AS q75_14, max(pct_rent_burden_30) AS max14,
  count(pct_rent_burden_50) AS nn15, count(DISTINCT pct_rent_burden_50) AS nu15,
  avg(pct_rent_burden_50) AS mean15, CASE WHEN count(pct_rent_burden_50) >= 2 THEN stddev_samp(pct_rent_burden_50) END AS std15, min(pct_rent_burden_50) AS min15, quantile_cont(pct_rent_burden_50, 0.25) AS q25_15, quantile_cont(pct_rent_burden_50, 0.5) AS q50_15, quantile_cont(pct_rent_burden_50, 0.75) AS q75_15, max(pct_rent_burden_50) AS max15,
  count(pct_commute_lt10) AS nn16, count(DISTINCT pct_commute_lt10) AS nu16,
  avg(pct_commute_lt10) AS mean16, CASE WHEN count(pct_commute_lt10) >= 2 THEN stddev_samp(pct_commute_lt10) END AS std16, min(pct_commute_lt10) AS min16, quantile_cont(pct_commute_lt10, 0.25) AS q25_16, quantile_cont(pct_commute_lt10, 0.5) AS q50_16, quantile_cont(pct_commute_lt10, 0.75) AS q75_16, max(pct_commute_lt10) AS max16,
  count(pct_commute_10_19) AS nn17, count(DISTINCT pct_commute_10_19) AS nu17,
  avg(pct_commute_10_19) AS mean17, CASE WHEN count(pct_commute_10_19) >= 2 THEN stddev_samp(pct_commute_10_19) END AS std17, min(pct_commute_10_19) AS min17, quantile_cont(pct_commute_10_19, 0.25) AS q25_17, quantile_cont(pct_commute_10_19, 0.5) AS q50_17, quantile_cont(pct_commute_10_19, 0.75) AS q75_17, max(pct_commute_10_19) AS max17,
  count(pct_commute_20_29) AS nn18, count(DISTINCT pct_commute_20_29) AS nu18,
  avg(pct_commute_20_29) AS mean18, CASE WHEN count(pct_commute_20_29) >= 2 THEN stddev_samp(pct_commute_20_29) END AS std18, min(pct_commute_20_29) AS min18, quantile_cont(pct_commute_20_29, 0.25) AS q25_18, quantile_cont(pct_commute_20_29, 0.5) AS q50_18, quantile_cont(pct_commute_20_29, 0.75) AS q75_18, max(pct_commute_20_29) AS max18,
  count(pct_commute_30_44) AS nn19, count(DISTINCT pct_commute_30_44) AS nu19,
  avg(pct_commute_30_44) AS mean19, CASE WHEN count(pct_commute_30_44) >= 2 THEN stddev_samp(pct_commute_30_44) END AS std19, min(pct_commute_30_44) AS min19, quantile_cont(pct_commute_30_44, 0.25) AS q25_19, quantile_cont(pct_commute_30_44, 0.5) AS q50_19, quantile_cont(pct_commute_30_44, 0.75) AS q75_19, max(pct_commute_30_44) AS max19,
  count(pct_commute_45_59) AS nn20, count(DISTINCT pct_commute_45_59) AS nu20,
  avg(pct_commute_45_59) AS mean20, CASE WHEN count(pct_commute_45_59) >= 2 THEN stddev_samp(pct_commute_45_59) END AS std20, min(pct_commute_45_59) AS min20, quantile_cont(pct_commute_45_59, 0.25) AS q25_20, quantile_cont(pct_commute_45_59, 0.5) AS q50_20, quantile_cont(pct_commute_45_59, 0.75) AS q75_20, max(pct_commute_45_59) AS max20,
  count(pct_commute_60_plus) AS nn21, count(DISTINCT pct_commute_60_plus) AS nu21,
  avg(pct_commute_60_plus) AS mean21, CASE WHEN count(pct_commute_60_plus) >= 2 THEN stddev_samp(pct_commute_60_plus) END AS std21, min(pct_commute_60_plus) AS min21, quantile_cont(pct_commute_60_plus, 0.25) AS q25_21, quantile_cont(pct_commute_60_plus, 0.5) AS q50_21, quantile_cont(pct_commute_60_plus, 0.75) AS q75_21, max(pct_commute_60_plus) AS max21,
  count(pct_drive_alone) AS nn22, count(DISTINCT pct_drive_alone) AS nu22,
  avg(pct_drive_alone) AS mean22, CASE WHEN count(pct_drive_alone) >= 2 THEN stddev_samp(pct_drive_alone) END AS std22, min(pct_drive_alone) AS min22, quantile_cont(pct_drive_alone, 0.25) AS q25_22, quantile_cont(pct_drive_alone, 0.5) AS q50_22, quantile_cont(pct_drive_alone, 0.75) AS q75_22, max(pct_drive_alone) AS max22,
  count(pct_carpool) AS nn23, count(DISTINCT pct_carpool) AS nu23,
  avg(pct_carpool) AS mean23, CASE WHEN count(pct_carpool) >= 2 THEN stddev_samp(pct_carpool) END AS std23, min(pct_carpool) AS min23, quantile_cont(pct_carpool, 0.25) AS q25_23, quantile_cont(pct_carpool, 0.5) AS q50_23, quantile_cont(pct_carpool, 0.75) AS q75_23, max(pct_carpool) AS max23,
  count(pct_car) AS nn24, count(DISTINCT pct_car) AS nu24,
  avg(pct_car) AS mean24, CASE WHEN count(pct_car) >= 2 THEN stddev_samp(pct_car) END AS std24, min(pct_car) AS min24, quantile_cont(pct_car, 0.25) AS q25_24, quantile_cont(pct_car, 0.5) AS q50_24, quantile_cont(pct_car, 0.75) AS q75_24, max(pct_car) AS max24,
  count(pct_transit) AS nn25, count(DISTINCT pct_transit) AS nu25,
  avg(pct_transit) AS mean25, CASE WHEN count(pct_transit) >= 2 THEN stddev_samp(pct_transit) END AS std25, min(pct_transit) AS min25, quantile_cont(pct_transit, 0.25) AS q25_25, quantile_cont(pct_transit, 0.5) AS q50_25, quantile_cont(pct_transit, 0.75) AS q75_25, max(pct_transit) AS max25,
  count(pct_walk) AS nn26, count(DISTINCT pct_walk) AS nu26,
  avg(pct_walk) AS mean26, CASE WHEN count(pct_walk) >= 2 THEN stddev_samp(pct_walk) END AS std26, min(pct_walk) AS min26, quantile_cont(pct_walk, 0.25) AS q25_26, quantile_cont(pct_walk, 0.5) AS q50_26, quantile_cont(pct_walk, 0.75) AS q75_26, max(pct_walk) AS max26,
  count(pct_wfh) AS nn27, count(DISTINCT pct_wfh) AS nu27,
  avg(pct_wfh) AS mean27, CASE WHEN count(pct_wfh) >= 2 THEN stddev_samp(pct_wfh) END AS std27, min(pct_wfh) AS min27, quantile_cont(pct_wfh, 0.25) AS q25_27, quantile_cont(pct_wfh, 0.5) AS q50_27, quantile_cont(pct_wfh, 0.75) AS q75_27, max(pct_wfh) AS max27,
  count(pct_white) AS nn28, count(DISTINCT pct_white) AS nu28,
  avg(pct_white) AS mean28, CASE WHEN count(pct_white) >= 2 THEN stddev_samp(pct_white) END AS std28, min(pct_white) AS min28, quantile_cont(pct_white, 0.25) AS q25_28, quantile_cont(pct_white, 0.5) AS q50_28, quantile_cont(pct_white, 0.75) AS q75_28, max(pct_white) AS max28,
  count(pct_black) AS nn29, count(DISTINCT pct_black) AS nu29,
  avg(pct_black) AS mean29, CASE WHEN count(pct_black) >= 2 THEN stddev_samp(pct_black) END AS std29, min(pct_black) AS min29, quantile_cont(pct_black, 0.25) AS q25_29, quantile_cont(pct_black, 0.5) AS q50_29, quantile_cont(pct_black, 0.75) AS q75_29, max(pct_black) AS max29,
  count(pct_asian) AS nn30, count(DISTINCT pct_asian) AS nu30,
  avg(pct_asian) AS mean30, CASE WHEN count(pct_asian) >= 2 THEN stddev_samp(pct_asian) END AS std30, min(pct_asian) AS min30, quantile_cont(pct_asian, 0.25) AS q25_30, quantile_cont(pct_asian, 0.5) AS q50_30, quantile_cont(pct_asian, 0.75) AS q75_30, max(pct_asian) AS max30,
  count(pct_hispanic) AS nn31, count(DISTINCT pct_hispanic) AS nu31,
  avg(pct_hispanic) AS mean31, CASE WHEN count(pct_hispanic) >= 2 THEN stddev_samp(pct_hispanic) END AS std31, min(pct_hispanic) AS min31, quantile_cont(pct_hispanic, 0.25) AS q25_31, quantile_cont(pct_hispanic, 0.5) AS q50_31, quantile_cont(pct_hispanic, 0.75) AS q75_31, max(pct_hispanic) AS max31,
  count(pct_other) AS nn32, count(DISTINCT pct_other) AS nu32,
  avg(pct_other) AS mean32, CASE WHEN count(pct_other) >= 2 THEN stddev_samp(pct_other) END AS std32, min(pct_other) AS min32, quantile_cont(pct_other, 0.25) AS q25_32, quantile_cont(pct_other, 0.5) AS q50_32, quantile_cont(pct_other, 0.75) AS q75_32, max(pct_other) AS max32,
  count(total_pop) AS nn33, count(DISTINCT total_pop) AS nu33,
  avg(total_pop) AS mean33, CASE WHEN count(total_pop) >= 2 THEN stddev_samp(total_pop) END AS std33, min(total_pop) AS min33, quantile_cont(total_pop, 0.25) AS q25_33, quantile_cont(total_pop, 0.5) AS q50_33, quantile_cont(total_pop, 0.75) AS q75_33, max(total_pop) AS max33,
  count(median_income) AS nn34, count(DISTINCT median_income) AS nu34,
  avg(median_income) AS mean34, CASE WHEN count(median_income) >= 2 THEN stddev_samp(median_income) END AS std34, min(median_income) AS min34, quantile_cont(median_income, 0.25) AS q25_34, quantile_cont(median_income, 0.5) AS q50_34, quantile_cont(median_income, 0.75) AS q75_34, max(median_income) AS max34,
  count(income_segment) AS nn35, count(DISTINCT income_segment) AS nu35,
  count(segment_rank) AS nn36, count(DISTINCT segment_rank) AS nu36,
  avg(segment_rank) AS mean36, CASE WHEN count(segment_rank) >= 2 THEN stddev_samp(segment_rank) END AS std36, min(segment_rank) AS min36, quantile_cont(segment_rank, 0.25) AS q25_36, quantile_cont(segment_rank, 0.5) AS q50_36, quantile_cont(segment_rank, 0.75) AS q75_36, max(segment_rank) AS max36
  FROM {clean} c)
SELECT 'metro_key' AS variable, 'string' AS dtype, n - nn0 AS nulls, nn0 AS non_nulls, nu0 AS n_unique, 100.0 * (n - nn0) / n AS missing_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM a
UNION ALL SELECT 'zcta' AS variable, 'string' AS dtype, n - nn1 AS nulls, nn1 AS non_nulls, nu1 AS n_unique, 100.0 * (n - nn1) / n AS missing_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM a
UNION ALL SELECT 'period' AS variable, 'timestamp_ntz' AS dtype, n - nn2 AS nulls, nn2 AS non_nulls, nu2 AS n_unique, 100.0 * (n - nn2) / n AS missing_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM a
UNION ALL SELECT 'batch_id' AS variable, 'bigint' AS dtype, n - nn3 AS nulls, nn3 AS non_nulls, nu3 AS n_unique, 100.0 * (n - nn3) / n AS missing_pct, CAST(mean3 AS DOUBLE) AS mean, CAST(std3 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'ingested_at' AS variable, 'timestamp' AS dtype, n - nn4 AS nulls, nn4 AS non_nulls, nu4 AS n_unique, 100.0 * (n - nn4) / n AS missing_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM a
UNION ALL SELECT 'zori' AS variable, 'double' AS dtype, n - nn5 AS nulls, nn5 AS non_nulls, nu5 AS n_unique, 100.0 * (n - nn5) / n AS missing_pct, CAST(mean5 AS DOUBLE) AS mean, CAST(std5 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'rent_to_income' AS variable, 'double' AS dtype, n - nn6 AS nulls, nn6 AS non_nulls, nu6 AS n_unique, 100.0 * (n - nn6) / n AS missing_pct, CAST(mean6 AS DOUBLE) AS mean, CAST(std6 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'long45_share' AS variable, 'double' AS dtype, n - nn7 AS nulls, nn7 AS non_nulls, nu7 AS n_unique, 100.0 * (n - nn7) / n AS missing_pct, CAST(mean7 AS DOUBLE) AS mean, CAST(std7 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'long60_share' AS variable, 'double' AS dtype, n - nn8 AS nulls, nn8 AS non_nulls, nu8 AS n_unique, 100.0 * (n - nn8) / n AS missing_pct, CAST(mean8 AS DOUBLE) AS mean, CAST(std8 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'commute_min_proxy' AS variable, 'double' AS dtype, n - nn9 AS nulls, nn9 AS non_nulls, nu9 AS n_unique, 100.0 * (n - nn9) / n AS missing_pct, CAST(mean9 AS DOUBLE) AS mean, CAST(std9 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'ttw_total' AS variable, 'double' AS dtype, n - nn10 AS nulls, nn10 AS non_nulls, nu10 AS n_unique, 100.0 * (n - nn10) / n AS missing_pct, CAST(mean10 AS DOUBLE) AS mean, CAST(std10 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'stops_per_km2' AS variable, 'double' AS dtype, n - nn11 AS nulls, nn11 AS non_nulls, nu11 AS n_unique, 100.0 * (n - nn11) / n AS missing_pct, CAST(mean11 AS DOUBLE) AS mean, CAST(std11 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'renter_share' AS variable, 'double' AS dtype, n - nn12 AS nulls, nn12 AS non_nulls, nu12 AS n_unique, 100.0 * (n - nn12) / n AS missing_pct, CAST(mean12 AS DOUBLE) AS mean, CAST(std12 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pop_density' AS variable, 'double' AS dtype, n - nn13 AS nulls, nn13 AS non_nulls, nu13 AS n_unique, 100.0 * (n - nn13) / n AS missing_pct, CAST(mean13 AS DOUBLE) AS mean, CAST(std13 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_rent_burden_30' AS variable, 'double' AS dtype, n - nn14 AS nulls, nn14 AS non_nulls, nu14 AS n_unique, 100.0 * (n - nn14) / n AS missing_pct, CAST(mean14 AS DOUBLE) AS mean, CAST(std14 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_rent_burden_50' AS variable, 'double' AS dtype, n - nn15 AS nulls, nn15 AS non_nulls, nu15 AS n_unique, 100.0 * (n - nn15) / n AS missing_pct, CAST(mean15 AS DOUBLE) AS mean, CAST(std15 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_lt10' AS variable, 'double' AS dtype, n - nn16 AS nulls, nn16 AS non_nulls, nu16 AS n_unique, 100.0 * (n - nn16) / n AS missing_pct, CAST(mean16 AS DOUBLE) AS mean, CAST(std16 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_10_19' AS variable, 'double' AS dtype, n - nn17 AS nulls, nn17 AS non_nulls, nu17 AS n_unique, 100.0 * (n - nn17) / n AS missing_pct, CAST(mean17 AS DOUBLE) AS mean, CAST(std17 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_20_29' AS variable, 'double' AS dtype, n - nn18 AS nulls, nn18 AS non_nulls, nu18 AS n_unique, 100.0 * (n - nn18) / n AS missing_pct, CAST(mean18 AS DOUBLE) AS mean, CAST(std18 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_30_44' AS variable, 'double' AS dtype, n - nn19 AS nulls, nn19 AS non_nulls, nu19 AS n_unique, 100.0 * (n - nn19) / n AS missing_pct, CAST(mean19 AS DOUBLE) AS mean, CAST(std19 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_45_59' AS variable, 'double' AS dtype, n - nn20 AS nulls, nn20 AS non_nulls, nu20 AS n_unique, 100.0 * (n - nn20) / n AS missing_pct, CAST(mean20 AS DOUBLE) AS mean, CAST(std20 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_commute_60_plus' AS variable, 'double' AS dtype, n - nn21 AS nulls, nn21 AS non_nulls, nu21 AS n_unique, 100.0 * (n - nn21) / n AS missing_pct, CAST(mean21 AS DOUBLE) AS mean, CAST(std21 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_drive_alone' AS variable, 'double' AS dtype, n - nn22 AS nulls, nn22 AS non_nulls, nu22 AS n_unique, 100.0 * (n - nn22) / n AS missing_pct, CAST(mean22 AS DOUBLE) AS mean, CAST(std22 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_carpool' AS variable, 'double' AS dtype, n - nn23 AS nulls, nn23 AS non_nulls, nu23 AS n_unique, 100.0 * (n - nn23) / n AS missing_pct, CAST(mean23 AS DOUBLE) AS mean, CAST(std23 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_car' AS variable, 'double' AS dtype, n - nn24 AS nulls, nn24 AS non_nulls, nu24 AS n_unique, 100.0 * (n - nn24) / n AS missing_pct, CAST(mean24 AS DOUBLE) AS mean, CAST(std24 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_transit' AS variable, 'double' AS dtype, n - nn25 AS nulls, nn25 AS non_nulls, nu25 AS n_unique, 100.0 * (n - nn25) / n AS missing_pct, CAST(mean25 AS DOUBLE) AS mean, CAST(std25 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_walk' AS variable, 'double' AS dtype, n - nn26 AS nulls, nn26 AS non_nulls, nu26 AS n_unique, 100.0 * (n - nn26) / n AS missing_pct, CAST(mean26 AS DOUBLE) AS mean, CAST(std26 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_wfh' AS variable, 'double' AS dtype, n - nn27 AS nulls, nn27 AS non_nulls, nu27 AS n_unique, 100.0 * (n - nn27) / n AS missing_pct, CAST(mean27 AS DOUBLE) AS mean, CAST(std27 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_white' AS variable, 'double' AS dtype, n - nn28 AS nulls, nn28 AS non_nulls, nu28 AS n_unique, 100.0 * (n - nn28) / n AS missing_pct, CAST(mean28 AS DOUBLE) AS mean, CAST(std28 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_black' AS variable, 'double' AS dtype, n - nn29 AS nulls, nn29 AS non_nulls, nu29 AS n_unique, 100.0 * (n - nn29) / n AS missing_pct, CAST(mean29 AS DOUBLE) AS mean, CAST(std29 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_asian' AS variable, 'double' AS dtype, n - nn30 AS nulls, nn30 AS non_nulls, nu30 AS n_unique, 100.0 * (n - nn30) / n AS missing_pct, CAST(mean30 AS DOUBLE) AS mean, CAST(std30 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_hispanic' AS variable, 'double' AS dtype, n - nn31 AS nulls, nn31 AS non_nulls, nu31 AS n_unique, 100.0 * (n - nn31) / n AS missing_pct, CAST(mean31 AS DOUBLE) AS mean, CAST(std31 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'pct_other' AS variable, 'double' AS dtype, n - nn32 AS nulls, nn32 AS non_nulls, nu32 AS n_unique, 100.0 * (n - nn32) / n AS missing_pct, CAST(mean32 AS DOUBLE) AS mean, CAST(std32 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'total_pop' AS variable, 'double' AS dtype, n - nn33 AS nulls, nn33 AS non_nulls, nu33 AS n_unique, 100.0 * (n - nn33) / n AS missing_pct, CAST(mean33 AS DOUBLE) AS mean, CAST(std33 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'median_income' AS variable, 'double' AS dtype, n - nn34 AS nulls, nn34 AS non_nulls, nu34 AS n_unique, 100.0 * (n - nn34) / n AS missing_pct, CAST(mean34 AS DOUBLE) AS mean, CAST(std34 AS DOUBLE) AS std FROM a
UNION ALL SELECT 'income_segment' AS variable, 'string' AS dtype, n - nn35 AS nulls, nn35 AS non_nulls, nu35 AS n_unique, 100.0 * (n - nn35) / n AS missing_pct, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std FROM a
UNION ALL SELECT 'segment_rank' AS variable, 'int' AS dtype, n - nn36 AS nulls, nn36 AS non_nulls, nu36 AS n_unique, 100.0 * (n - nn36) / n AS missing_pct, CAST(mean36 AS DOUBLE) AS mean, CAST(std36 AS DOUBLE) AS std FROM a
