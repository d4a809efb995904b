WITH c AS (SELECT * FROM {clean} x),
l AS (SELECT metro_key, 'zcta' AS column_name, zcta AS v FROM c UNION ALL SELECT metro_key, 'income_segment', income_segment FROM c),
f AS (SELECT metro_key, column_name, v, count(*) AS f FROM l WHERE v IS NOT NULL GROUP BY ALL),
t AS (SELECT metro_key, column_name, sum(f) AS count, count(*) AS n_unique, arg_min(v, (-f, v)) AS top, max(f) AS freq FROM f GROUP BY ALL),
g AS (SELECT DISTINCT metro_key, x.column_name FROM c, (VALUES ('zcta'), ('income_segment')) x(column_name)),
span AS (SELECT metro_key, min(period) AS first_period, max(period) AS last_period FROM c GROUP BY metro_key)
SELECT g.metro_key, g.column_name, CAST(coalesce(t.count, 0) AS BIGINT) AS count, coalesce(t.n_unique, 0) AS n_unique, t.top, t.freq,
       span.first_period, span.last_period
FROM g LEFT JOIN t USING (metro_key, column_name) JOIN span USING (metro_key)
