WITH b AS (SELECT metro_key, period, rent_to_income, commute_min_proxy, stops_per_km2, zori, median_income FROM {clean} c),
l AS (SELECT * FROM b UNPIVOT (value FOR column_name IN (rent_to_income, commute_min_proxy, stops_per_km2, zori, median_income))),
q AS (SELECT metro_key, period, column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, avg(value) AS mean FROM l GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.metro_key, f.period, f.column_name, n, q1, median, q3, mean, iqr,
       min(value) FILTER (WHERE value >= lo) AS whisker_low, max(value) FILTER (WHERE value <= hi) AS whisker_high,
       count(*) FILTER (WHERE value < lo OR value > hi) AS n_outliers
FROM f JOIN l USING (metro_key, period, column_name)
GROUP BY f.metro_key, f.period, f.column_name, n, q1, median, q3, mean, iqr
