WITH typed AS (
  SELECT
    metro_key,
    nullif(regexp_extract(ZCTA5CE, '([0-9]{5})', 1), '') AS zcta,
    CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(period, '%Y-%m-%d') AS TIMESTAMP) END AS period,
    batch_id, ingested_at,
    zori, rent_to_income, long45_share, long60_share, commute_min_proxy, ttw_total, stops_per_km2,
    renter_share, pop_density, pct_rent_burden_30, pct_rent_burden_50, pct_commute_lt10,
    pct_commute_10_19, pct_commute_20_29, pct_commute_30_44, pct_commute_45_59, pct_commute_60_plus,
    pct_drive_alone, pct_carpool, pct_car, pct_transit, pct_walk, pct_wfh, pct_white, pct_black,
    pct_asian, pct_hispanic, pct_other, total_pop,
    CASE WHEN regexp_full_match(regexp_replace(median_income, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(median_income, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS median_income,
    CASE WHEN income_segment IN ('Low', 'Medium', 'High') THEN income_segment END AS income_segment,
    CAST(CASE income_segment WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS INTEGER) AS segment_rank
  FROM area_snapshots
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metro_key, zcta, period ORDER BY ingested_at DESC, batch_id DESC,
      zori DESC NULLS LAST, rent_to_income DESC NULLS LAST, long45_share DESC NULLS LAST,
      long60_share DESC NULLS LAST, commute_min_proxy DESC NULLS LAST, ttw_total DESC NULLS LAST,
      stops_per_km2 DESC NULLS LAST, renter_share DESC NULLS LAST, pop_density DESC NULLS LAST,
      pct_rent_burden_30 DESC NULLS LAST, pct_rent_burden_50 DESC NULLS LAST, pct_commute_lt10 DESC NULLS LAST,
      pct_commute_10_19 DESC NULLS LAST, pct_commute_20_29 DESC NULLS LAST, pct_commute_30_44 DESC NULLS LAST,
      pct_commute_45_59 DESC NULLS LAST, pct_commute_60_plus DESC NULLS LAST, pct_drive_alone DESC NULLS LAST,
      pct_carpool DESC NULLS LAST, pct_car DESC NULLS LAST, pct_transit DESC NULLS LAST, pct_walk DESC NULLS LAST,
      pct_wfh DESC NULLS LAST, pct_white DESC NULLS LAST, pct_black DESC NULLS LAST, pct_asian DESC NULLS LAST,
      pct_hispanic DESC NULLS LAST, pct_other DESC NULLS LAST, total_pop DESC NULLS LAST,
      median_income DESC NULLS LAST, income_segment DESC NULLS LAST, segment_rank DESC NULLS LAST) AS rn
  FROM typed
  WHERE zcta IS NOT NULL AND period IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
