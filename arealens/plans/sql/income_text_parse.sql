SELECT raw, value, CASE WHEN value IS NULL THEN NULL ELSE value > 0 END AS valid, n_rows
FROM (
  SELECT median_income AS raw,
         CASE WHEN regexp_full_match(regexp_replace(median_income, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(median_income, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
         count(*) AS n_rows
  FROM area_snapshots WHERE median_income IS NOT NULL GROUP BY median_income
)
