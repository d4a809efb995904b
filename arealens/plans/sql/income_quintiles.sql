WITH r AS (SELECT * FROM {clean} c WHERE median_income > 0),
e AS (SELECT metro_key, period, quantile_cont(median_income, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM r GROUP BY ALL),
ok AS (SELECT * FROM e WHERE len(list_distinct(q)) = 6),
b AS (
  SELECT r.metro_key, r.zcta, r.period, r.median_income,
         CAST(1 + (q[2] < median_income)::INT + (q[3] < median_income)::INT + (q[4] < median_income)::INT + (q[5] < median_income)::INT AS INTEGER) AS quintile_rank
  FROM r JOIN ok USING (metro_key, period)
)
SELECT metro_key, zcta, period, median_income,
       ['Q1_Lowest', 'Q2_Low', 'Q3_Middle', 'Q4_High', 'Q5_Highest'][quintile_rank] AS quintile, quintile_rank,
       CAST(quintile_rank <= 2 AS INTEGER) AS low_income
FROM b
