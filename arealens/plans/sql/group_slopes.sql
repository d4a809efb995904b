WITH m AS (
  SELECT metro_key, period, regr_count(rent_to_income, commute_min_proxy) AS n,
         regr_sxx(rent_to_income, commute_min_proxy) AS sxx, regr_syy(rent_to_income, commute_min_proxy) AS syy,
         regr_sxy(rent_to_income, commute_min_proxy) AS sxy,
         regr_slope(rent_to_income, commute_min_proxy) AS slope, regr_intercept(rent_to_income, commute_min_proxy) AS intercept,
         min(commute_min_proxy) FILTER (WHERE rent_to_income IS NOT NULL) AS x_min,
         max(commute_min_proxy) FILTER (WHERE rent_to_income IS NOT NULL) AS x_max
  FROM {clean} c GROUP BY metro_key, period
)
SELECT metro_key, period, slope, intercept, CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2, CAST(n AS BIGINT) AS n,
       x_min, x_max, intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max
FROM m WHERE n >= 6 AND sxx > 0
