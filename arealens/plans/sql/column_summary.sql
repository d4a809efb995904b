WITH b AS (SELECT metro_key, period, zori, rent_to_income, long45_share, long60_share, commute_min_proxy, ttw_total, stops_per_km2, renter_share, pop_density, pct_rent_burden_30, pct_rent_burden_50, pct_commute_lt10, pct_commute_10_19, pct_commute_20_29, pct_commute_30_44, pct_commute_45_59, pct_commute_60_plus, pct_drive_alone, pct_carpool, pct_car, pct_transit, pct_walk, pct_wfh, pct_white, pct_black, pct_asian, pct_hispanic, pct_other, total_pop, median_income FROM {clean} c),
l AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (value FOR column_name IN (zori, rent_to_income, long45_share, long60_share, commute_min_proxy, ttw_total, stops_per_km2, renter_share, pop_density, pct_rent_burden_30, pct_rent_burden_50, pct_commute_lt10, pct_commute_10_19, pct_commute_20_29, pct_commute_30_44, pct_commute_45_59, pct_commute_60_plus, pct_drive_alone, pct_carpool, pct_car, pct_transit, pct_walk, pct_wfh, pct_white, pct_black, pct_asian, pct_hispanic, pct_other, total_pop, median_income)))
SELECT metro_key, period, column_name, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       100.0 * (count(*) - count(value)) / count(*) AS pct_missing
FROM l GROUP BY metro_key, period, column_name
