WITH b AS (SELECT period, metro_key, rent_to_income, commute_min_proxy, stops_per_km2 FROM {clean} c),
l AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (value FOR column_name IN (rent_to_income, commute_min_proxy, stops_per_km2)))
SELECT period, metro_key, false AS is_total, column_name, count(value) AS n, avg(value) AS mean
FROM l GROUP BY period, metro_key, column_name
UNION ALL
SELECT period, NULL, true, column_name, count(value), avg(value)
FROM l GROUP BY period, column_name
