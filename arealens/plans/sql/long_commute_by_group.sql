WITH r AS (
  SELECT metro_key, period, pct_commute_45_59 + pct_commute_60_plus AS pct_long_commute,
         CASE WHEN pct_white IS NULL AND pct_black IS NULL AND pct_hispanic IS NULL THEN NULL
              WHEN pct_white = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality White'
              WHEN pct_black = greatest(pct_white, pct_black, pct_hispanic) THEN 'Plurality Black'
              ELSE 'Plurality Hispanic' END AS plurality_category
  FROM {clean} c WHERE median_income > 0
),
a AS (SELECT metro_key, period, plurality_category, avg(pct_long_commute) AS mean_long_commute, count(pct_long_commute) AS n
      FROM r WHERE plurality_category IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY metro_key, period ORDER BY mean_long_commute DESC NULLS LAST, plurality_category) AS INTEGER) AS rank FROM a
