WITH e AS (
  SELECT metro_key, period, quantile_cont(median_income, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q
  FROM {clean} c WHERE median_income > 0 GROUP BY metro_key, period
)
SELECT metro_key, period, p.prob, round_even(q[p.i], 0) AS edge
FROM e, (VALUES (1, 0.0), (2, 0.2), (3, 0.4), (4, 0.6), (5, 0.8), (6, 1.0)) p(i, prob)
