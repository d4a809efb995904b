SELECT metro_key, period, rank, zcta, rent_to_income, commute_min_proxy, median_income FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY metro_key, period ORDER BY rent_to_income DESC, zcta) AS INTEGER) AS rank
  FROM {clean} c WHERE rent_to_income IS NOT NULL
) WHERE rank <= 10
