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
st AS (SELECT metro_key, period, avg(rent_to_income) AS mr, stddev_samp(rent_to_income) AS sr, avg(commute_min_proxy) AS mc, stddev_samp(commute_min_proxy) AS sc FROM lab GROUP BY ALL),
z AS (SELECT lab.*, CASE WHEN sr > 0 THEN (rent_to_income - mr) / sr END AS rz, CASE WHEN sc > 0 THEN (commute_min_proxy - mc) / sc END AS cz
      FROM lab JOIN st USING (metro_key, period)),
g AS (SELECT metro_key, period, 'plurality_category' AS group_var, plurality_category AS group_value, rz, cz FROM z
      UNION ALL SELECT metro_key, period, 'income_quintile', quintile, rz, cz FROM z)
SELECT metro_key, period, group_var, group_value, avg(rz) AS mean_rent_z, avg(cz) AS mean_commute_z, count(*) AS n
FROM g WHERE group_value IS NOT NULL GROUP BY ALL
