WITH r AS (
  SELECT *, pct_commute_45_59 + pct_commute_60_plus AS pct_long_commute,
         CASE WHEN pct_white IS NULL AND pct_black IS NULL AND pct_hispanic IS NULL THEN NULL
              WHEN pct_white = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality White'
              WHEN pct_black = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality Black'
              ELSE 'Plurality Hispanic' END AS plurality_category
  FROM {clean} c WHERE median_income > 0
),
e AS (SELECT metro_key, period, quantile_cont(median_income, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM r GROUP BY ALL),
lab AS (
  SELECT r.*, CASE WHEN len(list_distinct(e.q)) = 6 THEN ['Q1_Lowest', 'Q2_Low', 'Q3_Middle', 'Q4_High', 'Q5_Highest'][
           1 + (e.q[2] < median_income)::INT + (e.q[3] < median_income)::INT + (e.q[4] < median_income)::INT + (e.q[5] < median_income)::INT] END AS quintile
  FROM r JOIN e USING (metro_key, period)
),
g AS (SELECT 'plurality_category' AS group_var, plurality_category AS group_value, * FROM lab
      UNION ALL SELECT 'income_quintile', quintile, * FROM lab)
SELECT metro_key, period, group_var, group_value,
       round_even(avg(rent_to_income), 3) AS rent_to_income_mean, round_even(quantile_cont(rent_to_income, 0.5), 3) AS rent_to_income_median, round_even(CASE WHEN count(rent_to_income) >= 2 THEN stddev_samp(rent_to_income) END, 3) AS rent_to_income_std,
       round_even(avg(commute_min_proxy), 3) AS commute_min_proxy_mean, round_even(quantile_cont(commute_min_proxy, 0.5), 3) AS commute_min_proxy_median, round_even(CASE WHEN count(commute_min_proxy) >= 2 THEN stddev_samp(commute_min_proxy) END, 3) AS commute_min_proxy_std,
       round_even(avg(pct_long_commute), 3) AS pct_long_commute_mean, round_even(quantile_cont(pct_long_commute, 0.5), 3) AS pct_long_commute_median, round_even(CASE WHEN count(pct_long_commute) >= 2 THEN stddev_samp(pct_long_commute) END, 3) AS pct_long_commute_std,
       round_even(avg(stops_per_km2), 3) AS stops_per_km2_mean, round_even(quantile_cont(stops_per_km2, 0.5), 3) AS stops_per_km2_median, round_even(CASE WHEN count(stops_per_km2) >= 2 THEN stddev_samp(stops_per_km2) END, 3) AS stops_per_km2_std,
       count(*) AS n_zctas
FROM g WHERE group_value IS NOT NULL GROUP BY metro_key, period, group_var, group_value
