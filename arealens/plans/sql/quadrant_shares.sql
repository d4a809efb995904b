WITH c AS (SELECT * FROM {clean} x),
med AS (
  SELECT metro_key, period, quantile_cont(commute_min_proxy, 0.5) AS mx, quantile_cont(rent_to_income, 0.5) AS my
  FROM c GROUP BY metro_key, period
),
lab AS (
  SELECT c.metro_key, c.period,
         CASE WHEN commute_min_proxy > mx AND rent_to_income > my THEN 'high_pressure'
              WHEN rent_to_income > my THEN 'rent_burdened'
              WHEN commute_min_proxy > mx THEN 'commute_burdened'
              ELSE 'affordable' END AS quadrant
  FROM c JOIN med USING (metro_key, period)
  WHERE commute_min_proxy IS NOT NULL AND rent_to_income IS NOT NULL
),
grid AS (
  SELECT DISTINCT metro_key, period, q.quadrant
  FROM lab, (VALUES ('high_pressure'), ('rent_burdened'), ('commute_burdened'), ('affordable')) q(quadrant)
),
cnt AS (SELECT metro_key, period, quadrant, count(*) AS n FROM lab GROUP BY ALL),
tot AS (SELECT metro_key, period, count(*) AS t FROM lab GROUP BY ALL)
SELECT g.metro_key, g.period, g.quadrant, coalesce(cnt.n, 0) AS n, 100.0 * coalesce(cnt.n, 0) / tot.t AS pct
FROM grid g JOIN tot USING (metro_key, period) LEFT JOIN cnt USING (metro_key, period, quadrant)
