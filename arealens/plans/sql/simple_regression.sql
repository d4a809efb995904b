WITH m AS (
  SELECT metro_key, period, regr_count(rent_to_income, commute_min_proxy) AS n,
         regr_sxx(rent_to_income, commute_min_proxy) AS sxx, regr_syy(rent_to_income, commute_min_proxy) AS syy,
         regr_sxy(rent_to_income, commute_min_proxy) AS sxy,
         regr_slope(rent_to_income, commute_min_proxy) AS slope, regr_intercept(rent_to_income, commute_min_proxy) AS intercept
  FROM {clean} c GROUP BY metro_key, period
)
SELECT metro_key, period, slope, intercept,
       CASE WHEN syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r,
       CASE WHEN syy > 0 THEN sqrt((1 - (sxy * sxy) / (sxx * syy)) * syy / ((n - 2) * sxx)) ELSE 0.0 END AS std_err,
       CAST(n AS BIGINT) AS n
FROM m WHERE n >= 3 AND sxx > 0
