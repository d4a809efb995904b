SELECT metro_key, zcta, period,
       CAST(zori IS NULL AS INTEGER) AS miss_zori,
       CAST(rent_to_income IS NULL AS INTEGER) AS miss_rent_to_income,
       CAST(commute_min_proxy IS NULL AS INTEGER) AS miss_commute_min_proxy,
       CAST(ttw_total IS NULL AS INTEGER) AS miss_ttw_total,
       CAST(stops_per_km2 IS NULL AS INTEGER) AS miss_stops_per_km2,
       CAST(renter_share IS NULL AS INTEGER) AS miss_renter_share,
       CAST(pop_density IS NULL AS INTEGER) AS miss_pop_density,
       CAST(pct_car IS NULL AS INTEGER) AS miss_pct_car,
       CAST(pct_transit IS NULL AS INTEGER) AS miss_pct_transit,
       CAST(pct_white IS NULL AS INTEGER) AS miss_pct_white,
       CAST(pct_black IS NULL AS INTEGER) AS miss_pct_black,
       CAST(pct_hispanic IS NULL AS INTEGER) AS miss_pct_hispanic,
       CAST(total_pop IS NULL AS INTEGER) AS miss_total_pop,
       CAST(median_income IS NULL AS INTEGER) AS miss_median_income,
       CAST(income_segment IS NULL AS INTEGER) AS miss_income_segment
FROM {clean} c
