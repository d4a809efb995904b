SELECT metro_key, false AS is_total, count(*) AS n_rows, count(DISTINCT zcta) AS n_areas,
       count(DISTINCT period) AS n_periods, min(period) AS first_period, max(period) AS last_period
FROM {clean} c GROUP BY metro_key
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT zcta), count(DISTINCT period), min(period), max(period)
FROM {clean} c
