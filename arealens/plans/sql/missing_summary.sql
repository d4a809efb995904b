WITH a AS (
  SELECT metro_key, count(*) AS total_rows,
       count(*) FILTER (WHERE zori IS NULL) AS m_zori,
       count(*) FILTER (WHERE rent_to_income IS NULL) AS m_rent_to_income,
       count(*) FILTER (WHERE long45_share IS NULL) AS m_long45_share,
       count(*) FILTER (WHERE long60_share IS NULL) AS m_long60_share,
       count(*) FILTER (WHERE commute_min_proxy IS NULL) AS m_commute_min_proxy,
       count(*) FILTER (WHERE ttw_total IS NULL) AS m_ttw_total,
       count(*) FILTER (WHERE stops_per_km2 IS NULL) AS m_stops_per_km2,
       count(*) FILTER (WHERE renter_share IS NULL) AS m_renter_share,
       count(*) FILTER (WHERE pop_density IS NULL) AS m_pop_density,
       count(*) FILTER (WHERE pct_rent_burden_30 IS NULL) AS m_pct_rent_burden_30,
       count(*) FILTER (WHERE pct_rent_burden_50 IS NULL) AS m_pct_rent_burden_50,
       count(*) FILTER (WHERE pct_commute_lt10 IS NULL) AS m_pct_commute_lt10,
       count(*) FILTER (WHERE pct_commute_10_19 IS NULL) AS m_pct_commute_10_19,
       count(*) FILTER (WHERE pct_commute_20_29 IS NULL) AS m_pct_commute_20_29,
       count(*) FILTER (WHERE pct_commute_30_44 IS NULL) AS m_pct_commute_30_44,
       count(*) FILTER (WHERE pct_commute_45_59 IS NULL) AS m_pct_commute_45_59,
       count(*) FILTER (WHERE pct_commute_60_plus IS NULL) AS m_pct_commute_60_plus,
       count(*) FILTER (WHERE pct_drive_alone IS NULL) AS m_pct_drive_alone,
       count(*) FILTER (WHERE pct_carpool IS NULL) AS m_pct_carpool,
       count(*) FILTER (WHERE pct_car IS NULL) AS m_pct_car,
       count(*) FILTER (WHERE pct_transit IS NULL) AS m_pct_transit,
       count(*) FILTER (WHERE pct_walk IS NULL) AS m_pct_walk,
       count(*) FILTER (WHERE pct_wfh IS NULL) AS m_pct_wfh,
       count(*) FILTER (WHERE pct_white IS NULL) AS m_pct_white,
       count(*) FILTER (WHERE pct_black IS NULL) AS m_pct_black,
       count(*) FILTER (WHERE pct_asian IS NULL) AS m_pct_asian,
       count(*) FILTER (WHERE pct_hispanic IS NULL) AS m_pct_hispanic,
       count(*) FILTER (WHERE pct_other IS NULL) AS m_pct_other,
       count(*) FILTER (WHERE total_pop IS NULL) AS m_total_pop,
       count(*) FILTER (WHERE median_income IS NULL) AS m_median_income,
       count(*) FILTER (WHERE income_segment IS NULL) AS m_income_segment,
       count(*) FILTER (WHERE segment_rank IS NULL) AS m_segment_rank
  FROM {clean} c GROUP BY metro_key
),
l AS (
SELECT metro_key, 'zori' AS column_name, total_rows, m_zori AS n_missing FROM a
UNION ALL SELECT metro_key, 'rent_to_income' AS column_name, total_rows, m_rent_to_income AS n_missing FROM a
UNION ALL SELECT metro_key, 'long45_share' AS column_name, total_rows, m_long45_share AS n_missing FROM a
UNION ALL SELECT metro_key, 'long60_share' AS column_name, total_rows, m_long60_share AS n_missing FROM a
UNION ALL SELECT metro_key, 'commute_min_proxy' AS column_name, total_rows, m_commute_min_proxy AS n_missing FROM a
UNION ALL SELECT metro_key, 'ttw_total' AS column_name, total_rows, m_ttw_total AS n_missing FROM a
UNION ALL SELECT metro_key, 'stops_per_km2' AS column_name, total_rows, m_stops_per_km2 AS n_missing FROM a
UNION ALL SELECT metro_key, 'renter_share' AS column_name, total_rows, m_renter_share AS n_missing FROM a
UNION ALL SELECT metro_key, 'pop_density' AS column_name, total_rows, m_pop_density AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_rent_burden_30' AS column_name, total_rows, m_pct_rent_burden_30 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_rent_burden_50' AS column_name, total_rows, m_pct_rent_burden_50 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_lt10' AS column_name, total_rows, m_pct_commute_lt10 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_10_19' AS column_name, total_rows, m_pct_commute_10_19 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_20_29' AS column_name, total_rows, m_pct_commute_20_29 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_30_44' AS column_name, total_rows, m_pct_commute_30_44 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_45_59' AS column_name, total_rows, m_pct_commute_45_59 AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_commute_60_plus' AS column_name, total_rows, m_pct_commute_60_plus AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_drive_alone' AS column_name, total_rows, m_pct_drive_alone AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_carpool' AS column_name, total_rows, m_pct_carpool AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_car' AS column_name, total_rows, m_pct_car AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_transit' AS column_name, total_rows, m_pct_transit AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_walk' AS column_name, total_rows, m_pct_walk AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_wfh' AS column_name, total_rows, m_pct_wfh AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_white' AS column_name, total_rows, m_pct_white AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_black' AS column_name, total_rows, m_pct_black AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_asian' AS column_name, total_rows, m_pct_asian AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_hispanic' AS column_name, total_rows, m_pct_hispanic AS n_missing FROM a
UNION ALL SELECT metro_key, 'pct_other' AS column_name, total_rows, m_pct_other AS n_missing FROM a
UNION ALL SELECT metro_key, 'total_pop' AS column_name, total_rows, m_total_pop AS n_missing FROM a
UNION ALL SELECT metro_key, 'median_income' AS column_name, total_rows, m_median_income AS n_missing FROM a
UNION ALL SELECT metro_key, 'income_segment' AS column_name, total_rows, m_income_segment AS n_missing FROM a
UNION ALL SELECT metro_key, 'segment_rank' AS column_name, total_rows, m_segment_rank AS n_missing FROM a
)
SELECT metro_key, column_name, total_rows, n_missing, 100.0 * n_missing / total_rows AS pct_missing,
       n_missing / total_rows AS fraction_missing, total_rows - n_missing AS n_non_null
FROM l WHERE n_missing > 0
