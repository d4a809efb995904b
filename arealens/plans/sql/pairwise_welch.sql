WITH r AS (
  SELECT metro_key, period, rent_to_income, commute_min_proxy, pct_car,
         CASE WHEN pct_white > 50 THEN 'Majority White' WHEN pct_black > 50 THEN 'Majority Black'
              WHEN pct_hispanic > 50 THEN 'Majority Hispanic' ELSE 'Diverse' END AS lab
  FROM {clean} c WHERE median_income > 0
),
l AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (v FOR outcome IN (rent_to_income, commute_min_proxy, pct_car))),
m AS (SELECT metro_key, period, outcome, lab, count(v) AS n, avg(v) AS mean, var_samp(v) AS var FROM l GROUP BY ALL),
p AS (
  SELECT a.metro_key, a.period, a.outcome, a.lab AS group_1, b.lab AS group_2, a.n AS n1, b.n AS n2,
         a.mean AS m1, b.mean AS m2, a.var / a.n AS v1, b.var / b.n AS v2, a.n < 2 OR b.n < 2 AS small
  FROM m a JOIN m b ON a.metro_key = b.metro_key AND a.period = b.period AND a.outcome = b.outcome AND a.lab < b.lab
)
SELECT metro_key, period, outcome, group_1, group_2, n1, n2,
       CASE WHEN NOT small THEN m1 - m2 END AS mean_diff,
       CASE WHEN NOT small AND v1 + v2 > 0 THEN (m1 - m2) / sqrt(v1 + v2) END AS t_stat,
       CASE WHEN small THEN 'too few obs' END AS note
FROM p
