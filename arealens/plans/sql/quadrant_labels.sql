WITH c AS (SELECT * FROM {clean} x),
med AS (
  SELECT metro_key, period, quantile_cont(commute_min_proxy, 0.5) AS mx, quantile_cont(rent_to_income, 0.5) AS my
  FROM c GROUP BY metro_key, period
)
SELECT c.metro_key, c.zcta, c.period, commute_min_proxy, rent_to_income,
       CASE WHEN commute_min_proxy > mx AND rent_to_income > my THEN 'high_pressure'
            WHEN rent_to_income > my THEN 'rent_burdened'
            WHEN commute_min_proxy > mx THEN 'commute_burdened'
            ELSE 'affordable' END AS quadrant
FROM c JOIN med USING (metro_key, period)
WHERE commute_min_proxy IS NOT NULL AND rent_to_income IS NOT NULL
