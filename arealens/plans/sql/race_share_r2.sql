WITH b AS (SELECT metro_key, period, rent_to_income, pct_black, pct_hispanic, pct_white, pct_asian, pct_other FROM {clean} c),
l AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (value FOR share IN (pct_black, pct_hispanic, pct_white, pct_asian, pct_other))),
m AS (
  SELECT metro_key, period, share, regr_count(rent_to_income, value) AS n, regr_sxx(rent_to_income, value) AS sxx,
         regr_syy(rent_to_income, value) AS syy, regr_sxy(rent_to_income, value) AS sxy,
         regr_slope(rent_to_income, value) AS slope, regr_intercept(rent_to_income, value) AS intercept
  FROM l GROUP BY ALL
)
SELECT metro_key, period, share, CASE WHEN sxx > 0 THEN slope END AS slope, CASE WHEN sxx > 0 THEN intercept END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2, CAST(n AS BIGINT) AS n
FROM m WHERE n >= 2
