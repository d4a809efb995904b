WITH c AS (SELECT * FROM {clean} x),
m AS (SELECT metro_key, period,
         quantile_cont(zori, 0.5) AS m_zori,
         quantile_cont(rent_to_income, 0.5) AS m_rent_to_income,
         quantile_cont(long45_share, 0.5) AS m_long45_share,
         quantile_cont(long60_share, 0.5) AS m_long60_share,
         quantile_cont(commute_min_proxy, 0.5) AS m_commute_min_proxy,
         quantile_cont(ttw_total, 0.5) AS m_ttw_total,
         quantile_cont(stops_per_km2, 0.5) AS m_stops_per_km2,
         quantile_cont(renter_share, 0.5) AS m_renter_share,
         quantile_cont(pop_density, 0.5) AS m_pop_density,
         quantile_cont(pct_rent_burden_30, 0.5) AS m_pct_rent_burden_30,
         quantile_cont(pct_rent_burden_50, 0.5) AS m_pct_rent_burden_50,
         quantile_cont(pct_commute_lt10, 0.5) AS m_pct_commute_lt10,
         quantile_cont(pct_commute_10_19, 0.5) AS m_pct_commute_10_19,
         quantile_cont(pct_commute_20_29, 0.5) AS m_pct_commute_20_29,
         quantile_cont(pct_commute_30_44, 0.5) AS m_pct_commute_30_44,
         quantile_cont(pct_commute_45_59, 0.5) AS m_pct_commute_45_59,
         quantile_cont(pct_commute_60_plus, 0.5) AS m_pct_commute_60_plus,
         quantile_cont(pct_drive_alone, 0.5) AS m_pct_drive_alone,
         quantile_cont(pct_carpool, 0.5) AS m_pct_carpool,
         quantile_cont(pct_car, 0.5) AS m_pct_car,
         quantile_cont(pct_transit, 0.5) AS m_pct_transit,
         quantile_cont(pct_walk, 0.5) AS m_pct_walk,
         quantile_cont(pct_wfh, 0.5) AS m_pct_wfh,
         quantile_cont(pct_white, 0.5) AS m_pct_white,
         quantile_cont(pct_black, 0.5) AS m_pct_black,
         quantile_cont(pct_asian, 0.5) AS m_pct_asian,
         quantile_cont(pct_hispanic, 0.5) AS m_pct_hispanic,
         quantile_cont(pct_other, 0.5) AS m_pct_other,
         quantile_cont(total_pop, 0.5) AS m_total_pop,
         quantile_cont(median_income, 0.5) AS m_median_income
       FROM c GROUP BY metro_key, period)
SELECT c.metro_key, c.zcta, c.period, c.batch_id, c.ingested_at,
       coalesce(c.zori, m.m_zori) AS zori,
       coalesce(c.rent_to_income, m.m_rent_to_income) AS rent_to_income,
       coalesce(c.long45_share, m.m_long45_share) AS long45_share,
       coalesce(c.long60_share, m.m_long60_share) AS long60_share,
       coalesce(c.commute_min_proxy, m.m_commute_min_proxy) AS commute_min_proxy,
       coalesce(c.ttw_total, m.m_ttw_total) AS ttw_total,
       coalesce(c.stops_per_km2, m.m_stops_per_km2) AS stops_per_km2,
       coalesce(c.renter_share, m.m_renter_share) AS renter_share,
       coalesce(c.pop_density, m.m_pop_density) AS pop_density,
       coalesce(c.pct_rent_burden_30, m.m_pct_rent_burden_30) AS pct_rent_burden_30,
       coalesce(c.pct_rent_burden_50, m.m_pct_rent_burden_50) AS pct_rent_burden_50,
       coalesce(c.pct_commute_lt10, m.m_pct_commute_lt10) AS pct_commute_lt10,
       coalesce(c.pct_commute_10_19, m.m_pct_commute_10_19) AS pct_commute_10_19,
       coalesce(c.pct_commute_20_29, m.m_pct_commute_20_29) AS pct_commute_20_29,
       coalesce(c.pct_commute_30_44, m.m_pct_commute_30_44) AS pct_commute_30_44,
       coalesce(c.pct_commute_45_59, m.m_pct_commute_45_59) AS pct_commute_45_59,
       coalesce(c.pct_commute_60_plus, m.m_pct_commute_60_plus) AS pct_commute_60_plus,
       coalesce(c.pct_drive_alone, m.m_pct_drive_alone) AS pct_drive_alone,
       coalesce(c.pct_carpool, m.m_pct_carpool) AS pct_carpool,
       coalesce(c.pct_car, m.m_pct_car) AS pct_car,
       coalesce(c.pct_transit, m.m_pct_transit) AS pct_transit,
       coalesce(c.pct_walk, m.m_pct_walk) AS pct_walk,
       coalesce(c.pct_wfh, m.m_pct_wfh) AS pct_wfh,
       coalesce(c.pct_white, m.m_pct_white) AS pct_white,
       coalesce(c.pct_black, m.m_pct_black) AS pct_black,
       coalesce(c.pct_asian, m.m_pct_asian) AS pct_asian,
       coalesce(c.pct_hispanic, m.m_pct_hispanic) AS pct_hispanic,
       coalesce(c.pct_other, m.m_pct_other) AS pct_other,
       coalesce(c.total_pop, m.m_total_pop) AS total_pop,
       coalesce(c.median_income, m.m_median_income) AS median_income,
       coalesce(c.income_segment, 'Unknown') AS income_segment, c.segment_rank
FROM c JOIN m USING (metro_key, period)
