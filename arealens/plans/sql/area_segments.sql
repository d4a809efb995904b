SELECT metro_key, zcta, period,
  pct_commute_45_59 + pct_commute_60_plus AS pct_long_commute,
  coalesce(pct_commute_45_59, 0) + coalesce(pct_commute_60_plus, 0) AS pct_long_commute_filled,
  CASE WHEN pct_white > 50 THEN 'Majority White' WHEN pct_black > 50 THEN 'Majority Black'
       WHEN pct_hispanic > 50 THEN 'Majority Hispanic' ELSE 'Diverse' END AS majority_category,
  CASE WHEN pct_white IS NULL AND pct_black IS NULL AND pct_hispanic IS NULL THEN NULL
       WHEN pct_white = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality White'
       WHEN pct_black = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality Black'
       ELSE 'Plurality Hispanic' END AS plurality_category
FROM {clean} c
