WITH v AS (SELECT metro_key, period, rent_to_income AS v FROM {clean} c WHERE rent_to_income IS NOT NULL),
s AS (SELECT metro_key, period, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT h.*, k.point, CASE WHEN k.point = 200 THEN hi + 3 * bw ELSE (lo - 3 * bw) + (k.point - 1) * ((hi - lo + 6 * bw) / 199) END AS x
      FROM h CROSS JOIN (SELECT range AS point FROM range(1, 201)) k)
SELECT g.metro_key, g.period, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bw) * ((g.x - v.v) / g.bw))) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM g JOIN v USING (metro_key, period)
GROUP BY g.metro_key, g.period, g.point, g.x, g.n, g.bw
