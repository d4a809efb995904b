WITH r AS (
  SELECT metro_key, period, rent_to_income AS v,
         CASE WHEN pct_white IS NULL AND pct_black IS NULL AND pct_hispanic IS NULL THEN NULL
              WHEN pct_white = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality White'
              WHEN pct_black = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality Black'
              ELSE 'Plurality Hispanic' END AS lab
  FROM {clean} c WHERE median_income > 0 AND rent_to_income IS NOT NULL
),
m AS (SELECT metro_key, period, lab, count(v) AS n, avg(v) AS mean, var_samp(v) AS var FROM r WHERE lab IS NOT NULL GROUP BY ALL),
p AS (
  SELECT a.metro_key, a.period, a.lab AS group_1, b.lab AS group_2, a.n AS n1, b.n AS n2, a.mean - b.mean AS mean_diff,
         ((a.n - 1) * coalesce(a.var, 0) + (b.n - 1) * coalesce(b.var, 0)) / (a.n + b.n - 2) AS sp2
  FROM m a JOIN m b ON a.metro_key = b.metro_key AND a.period = b.period AND a.lab < b.lab
)
SELECT metro_key, period, group_1, group_2, n1, n2, mean_diff,
       CASE WHEN n1 + n2 >= 3 AND sp2 > 0 THEN mean_diff / sqrt(sp2 * (1.0 / n1 + 1.0 / n2)) END AS t_stat
FROM p
