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
g AS (SELECT metro_key, period, 'plurality_category' AS group_var, plurality_category AS gv, rent_to_income, pct_long_commute, stops_per_km2, commute_min_proxy FROM lab
      UNION ALL SELECT metro_key, period, 'income_quintile', quintile, rent_to_income, pct_long_commute, stops_per_km2, commute_min_proxy FROM lab),
l AS (SELECT * FROM (SELECT * FROM g WHERE gv IS NOT NULL)
      UNPIVOT INCLUDE NULLS (v FOR outcome IN (rent_to_income, pct_long_commute, stops_per_km2, commute_min_proxy))),
m AS (SELECT metro_key, period, group_var, outcome, gv, count(v) AS n, avg(v) AS mean, var_pop(v) AS vp FROM l GROUP BY ALL),
a AS (
  SELECT metro_key, period, group_var, outcome, CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS n_groups, sum(n) AS n,
         sum(n * mean) FILTER (WHERE n > 0) AS s, sum(n * mean * mean) FILTER (WHERE n > 0) AS ss, sum(n * vp) FILTER (WHERE n > 0) AS within
  FROM m GROUP BY ALL
)
SELECT metro_key, period, group_var, outcome, n_groups, CAST(n AS BIGINT) AS n,
       CASE WHEN n_groups >= 2 AND n > n_groups AND within > 0
            THEN (greatest(ss - n * (s / n) * (s / n), 0) / (n_groups - 1)) / (within / (n - n_groups)) END AS f_stat
FROM a
