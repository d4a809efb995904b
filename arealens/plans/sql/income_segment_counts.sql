WITH c AS (SELECT * FROM {clean} x),
tot AS (SELECT metro_key, period, count(*) AS t FROM c GROUP BY ALL),
lv AS (SELECT * FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) v(income_segment, segment_rank)),
cnt AS (SELECT metro_key, period, income_segment, count(*) AS n FROM c GROUP BY ALL)
SELECT tot.metro_key, tot.period, lv.income_segment, CAST(lv.segment_rank AS INTEGER) AS segment_rank,
       coalesce(cnt.n, 0) AS n, 100.0 * coalesce(cnt.n, 0) / tot.t AS pct
FROM tot CROSS JOIN lv LEFT JOIN cnt ON cnt.metro_key = tot.metro_key AND cnt.period = tot.period AND cnt.income_segment = lv.income_segment
UNION ALL
SELECT cnt.metro_key, cnt.period, NULL, NULL, cnt.n, 100.0 * cnt.n / tot.t
FROM cnt JOIN tot USING (metro_key, period) WHERE cnt.income_segment IS NULL
