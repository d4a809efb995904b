WITH b AS (SELECT metro_key, period, rent_to_income, commute_min_proxy, stops_per_km2, zori, median_income FROM {clean} c),
l AS (SELECT * FROM b UNPIVOT (value FOR column_name IN (rent_to_income, commute_min_proxy, stops_per_km2, zori, median_income))),
s0 AS (SELECT metro_key, period, column_name, min(value) AS lo0, max(value) AS hi0, avg(value) AS mean, quantile_cont(value, 0.5) AS median FROM l GROUP BY ALL),
s AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
w AS (SELECT *, (hi - lo) / 40 AS wd FROM s),
g AS (SELECT l.*, w.lo, w.hi, w.wd, CAST(least(40, greatest(1, floor((value - w.lo) / w.wd) + 1)) AS INTEGER) AS b0
      FROM l JOIN w USING (metro_key, period, column_name)),
p AS (SELECT *, CASE WHEN b0 > 1 AND value < lo + (b0 - 1) * wd THEN b0 - 1
                     WHEN b0 < 40 AND value >= lo + b0 * wd THEN b0 + 1 ELSE b0 END AS bin FROM g),
cnt AS (SELECT metro_key, period, column_name, bin, count(*) AS n FROM p GROUP BY ALL)
SELECT w.metro_key, w.period, w.column_name, CAST(k.bin AS INTEGER) AS bin, w.lo + (k.bin - 1) * w.wd AS lower,
       CASE WHEN k.bin = 40 THEN w.hi ELSE w.lo + k.bin * w.wd END AS upper, coalesce(cnt.n, 0) AS count, w.mean, w.median
FROM w CROSS JOIN (SELECT range AS bin FROM range(1, 41)) k
LEFT JOIN cnt ON cnt.metro_key = w.metro_key AND cnt.period = w.period AND cnt.column_name = w.column_name AND cnt.bin = k.bin
