WITH a AS (SELECT
  count(*) - count(nullif(metro_key, '?')) AS b_metro_key, count(nullif(metro_key, '?')) AS n_metro_key,
  count(*) - count(nullif(ZCTA5CE, '?')) AS b_ZCTA5CE, count(nullif(ZCTA5CE, '?')) AS n_ZCTA5CE,
  count(*) - count(nullif(period, '?')) AS b_period, count(nullif(period, '?')) AS n_period,
  count(*) - count(batch_id) AS b_batch_id, count(batch_id) AS n_batch_id,
  count(*) - count(ingested_at) AS b_ingested_at, count(ingested_at) AS n_ingested_at,
  count(*) - count(zori) AS b_zori, count(zori) AS n_zori,
  count(*) - count(rent_to_income) AS b_rent_to_income, count(rent_to_income) AS n_rent_to_income,
  count(*) - count(long45_share) AS b_long45_share, count(long45_share) AS n_long45_share,
  count(*) - count(long60_share) AS b_long60_share, count(long60_share) AS n_long60_share,
  count(*) - count(commute_min_proxy) AS b_commute_min_proxy, count(commute_min_proxy) AS n_commute_min_proxy,
  count(*) - count(ttw_total) AS b_ttw_total, count(ttw_total) AS n_ttw_total,
  count(*) - count(stops_per_km2) AS b_stops_per_km2, count(stops_per_km2) AS n_stops_per_km2,
  count(*) - count(renter_share) AS b_renter_share, count(renter_share) AS n_renter_share,
  count(*) - count(pop_density) AS b_pop_density, count(pop_density) AS n_pop_density,
  count(*) - count(pct_rent_burden_30) AS b_pct_rent_burden_30, count(pct_rent_burden_30) AS n_pct_rent_burden_30,
  count(*) - count(pct_rent_burden_50) AS b_pct_rent_burden_50, count(pct_rent_burden_50) AS n_pct_rent_burden_50,
  count(*) - count(pct_commute_lt10) AS b_pct_commute_lt10, count(pct_commute_lt10) AS n_pct_commute_lt10,
  count(*) - count(pct_commute_10_19) AS b_pct_commute_10_19, count(pct_commute_10_19) AS n_pct_commute_10_19,
  count(*) - count(pct_commute_20_29) AS b_pct_commute_20_29, count(pct_commute_20_29) AS n_pct_commute_20_29,
  count(*) - count(pct_commute_30_44) AS b_pct_commute_30_44, count(pct_commute_30_44) AS n_pct_commute_30_44,
  count(*) - count(pct_commute_45_59) AS b_pct_commute_45_59, count(pct_commute_45_59) AS n_pct_commute_45_59,
  count(*) - count(pct_commute_60_plus) AS b_pct_commute_60_plus, count(pct_commute_60_plus) AS n_pct_commute_60_plus,
  count(*) - count(pct_drive_alone) AS b_pct_drive_alone, count(pct_drive_alone) AS n_pct_drive_alone,
  count(*) - count(pct_carpool) AS b_pct_carpool, count(pct_carpool) AS n_pct_carpool,
  count(*) - count(pct_car) AS b_pct_car, count(pct_car) AS n_pct_car,
  count(*) - count(pct_transit) AS b_pct_transit, count(pct_transit) AS n_pct_transit,
  count(*) - count(pct_walk) AS b_pct_walk, count(pct_walk) AS n_pct_walk,
  count(*) - count(pct_wfh) AS b_pct_wfh, count(pct_wfh) AS n_pct_wfh,
  count(*) - count(pct_white) AS b_pct_white, count(pct_white) AS n_pct_white,
  count(*) - count(pct_black) AS b_pct_black, count(pct_black) AS n_pct_black,
  count(*) - count(pct_asian) AS b_pct_asian, count(pct_asian) AS n_pct_asian,
  count(*) - count(pct_hispanic) AS b_pct_hispanic, count(pct_hispanic) AS n_pct_hispanic,
  count(*) - count(pct_other) AS b_pct_other, count(pct_other) AS n_pct_other,
  count(*) - count(total_pop) AS b_total_pop, count(total_pop) AS n_total_pop,
  count(*) - count(nullif(median_income, '?')) AS b_median_income, count(nullif(median_income, '?')) AS n_median_income,
  count(*) - count(nullif(income_segment, '?')) AS b_income_segment, count(nullif(income_segment, '?')) AS n_income_segment
  FROM area_snapshots)
SELECT 'metro_key' AS column_name, 'string' AS dtype, b_metro_key AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'ZCTA5CE' AS column_name, 'string' AS dtype, b_ZCTA5CE AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'period' AS column_name, 'string' AS dtype, b_period AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'batch_id' AS column_name, 'bigint' AS dtype, b_batch_id AS missing_before, CAST(b_batch_id AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'ingested_at' AS column_name, 'timestamp' AS dtype, b_ingested_at AS missing_before, CAST(b_ingested_at AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'zori' AS column_name, 'double' AS dtype, b_zori AS missing_before, CAST(CASE WHEN n_zori > 0 THEN 0 ELSE b_zori END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'rent_to_income' AS column_name, 'double' AS dtype, b_rent_to_income AS missing_before, CAST(CASE WHEN n_rent_to_income > 0 THEN 0 ELSE b_rent_to_income END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'long45_share' AS column_name, 'double' AS dtype, b_long45_share AS missing_before, CAST(CASE WHEN n_long45_share > 0 THEN 0 ELSE b_long45_share END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'long60_share' AS column_name, 'double' AS dtype, b_long60_share AS missing_before, CAST(CASE WHEN n_long60_share > 0 THEN 0 ELSE b_long60_share END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'commute_min_proxy' AS column_name, 'double' AS dtype, b_commute_min_proxy AS missing_before, CAST(CASE WHEN n_commute_min_proxy > 0 THEN 0 ELSE b_commute_min_proxy END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'ttw_total' AS column_name, 'double' AS dtype, b_ttw_total AS missing_before, CAST(CASE WHEN n_ttw_total > 0 THEN 0 ELSE b_ttw_total END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'stops_per_km2' AS column_name, 'double' AS dtype, b_stops_per_km2 AS missing_before, CAST(CASE WHEN n_stops_per_km2 > 0 THEN 0 ELSE b_stops_per_km2 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'renter_share' AS column_name, 'double' AS dtype, b_renter_share AS missing_before, CAST(CASE WHEN n_renter_share > 0 THEN 0 ELSE b_renter_share END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pop_density' AS column_name, 'double' AS dtype, b_pop_density AS missing_before, CAST(CASE WHEN n_pop_density > 0 THEN 0 ELSE b_pop_density END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_rent_burden_30' AS column_name, 'double' AS dtype, b_pct_rent_burden_30 AS missing_before, CAST(CASE WHEN n_pct_rent_burden_30 > 0 THEN 0 ELSE b_pct_rent_burden_30 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_rent_burden_50' AS column_name, 'double' AS dtype, b_pct_rent_burden_50 AS missing_before, CAST(CASE WHEN n_pct_rent_burden_50 > 0 THEN 0 ELSE b_pct_rent_burden_50 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_lt10' AS column_name, 'double' AS dtype, b_pct_commute_lt10 AS missing_before, CAST(CASE WHEN n_pct_commute_lt10 > 0 THEN 0 ELSE b_pct_commute_lt10 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_10_19' AS column_name, 'double' AS dtype, b_pct_commute_10_19 AS missing_before, CAST(CASE WHEN n_pct_commute_10_19 > 0 THEN 0 ELSE b_pct_commute_10_19 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_20_29' AS column_name, 'double' AS dtype, b_pct_commute_20_29 AS missing_before, CAST(CASE WHEN n_pct_commute_20_29 > 0 THEN 0 ELSE b_pct_commute_20_29 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_30_44' AS column_name, 'double' AS dtype, b_pct_commute_30_44 AS missing_before, CAST(CASE WHEN n_pct_commute_30_44 > 0 THEN 0 ELSE b_pct_commute_30_44 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_45_59' AS column_name, 'double' AS dtype, b_pct_commute_45_59 AS missing_before, CAST(CASE WHEN n_pct_commute_45_59 > 0 THEN 0 ELSE b_pct_commute_45_59 END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_commute_60_plus' AS column_name, 'double' AS dtype, b_pct_commute_60_plus AS missing_before, CAST(CASE WHEN n_pct_commute_60_plus > 0 THEN 0 ELSE b_pct_commute_60_plus END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_drive_alone' AS column_name, 'double' AS dtype, b_pct_drive_alone AS missing_before, CAST(CASE WHEN n_pct_drive_alone > 0 THEN 0 ELSE b_pct_drive_alone END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_carpool' AS column_name, 'double' AS dtype, b_pct_carpool AS missing_before, CAST(CASE WHEN n_pct_carpool > 0 THEN 0 ELSE b_pct_carpool END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_car' AS column_name, 'double' AS dtype, b_pct_car AS missing_before, CAST(CASE WHEN n_pct_car > 0 THEN 0 ELSE b_pct_car END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_transit' AS column_name, 'double' AS dtype, b_pct_transit AS missing_before, CAST(CASE WHEN n_pct_transit > 0 THEN 0 ELSE b_pct_transit END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_walk' AS column_name, 'double' AS dtype, b_pct_walk AS missing_before, CAST(CASE WHEN n_pct_walk > 0 THEN 0 ELSE b_pct_walk END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_wfh' AS column_name, 'double' AS dtype, b_pct_wfh AS missing_before, CAST(CASE WHEN n_pct_wfh > 0 THEN 0 ELSE b_pct_wfh END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_white' AS column_name, 'double' AS dtype, b_pct_white AS missing_before, CAST(CASE WHEN n_pct_white > 0 THEN 0 ELSE b_pct_white END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_black' AS column_name, 'double' AS dtype, b_pct_black AS missing_before, CAST(CASE WHEN n_pct_black > 0 THEN 0 ELSE b_pct_black END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_asian' AS column_name, 'double' AS dtype, b_pct_asian AS missing_before, CAST(CASE WHEN n_pct_asian > 0 THEN 0 ELSE b_pct_asian END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_hispanic' AS column_name, 'double' AS dtype, b_pct_hispanic AS missing_before, CAST(CASE WHEN n_pct_hispanic > 0 THEN 0 ELSE b_pct_hispanic END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'pct_other' AS column_name, 'double' AS dtype, b_pct_other AS missing_before, CAST(CASE WHEN n_pct_other > 0 THEN 0 ELSE b_pct_other END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'total_pop' AS column_name, 'double' AS dtype, b_total_pop AS missing_before, CAST(CASE WHEN n_total_pop > 0 THEN 0 ELSE b_total_pop END AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'median_income' AS column_name, 'string' AS dtype, b_median_income AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM a
UNION ALL SELECT 'income_segment' AS column_name, 'string' AS dtype, b_income_segment AS missing_before, CAST(0 AS BIGINT) AS missing_after FROM a
