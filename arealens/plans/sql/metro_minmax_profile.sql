WITH m AS (
  SELECT period, metro_key, avg(rent_to_income) AS mean_rent_to_income, avg(commute_min_proxy) AS mean_commute_min_proxy,
         avg(long45_share) AS mean_long45_share, avg(stops_per_km2) AS mean_stops_per_km2, avg(zori) AS mean_zori
  FROM {clean} c GROUP BY period, metro_key
),
r AS (
  SELECT *,
    min(mean_rent_to_income) OVER w AS a1, max(mean_rent_to_income) OVER w AS b1,
    min(mean_commute_min_proxy) OVER w AS a2, max(mean_commute_min_proxy) OVER w AS b2,
    min(mean_long45_share) OVER w AS a3, max(mean_long45_share) OVER w AS b3,
    min(mean_stops_per_km2) OVER w AS a4, max(mean_stops_per_km2) OVER w AS b4,
    min(mean_zori) OVER w AS a5, max(mean_zori) OVER w AS b5
  FROM m WINDOW w AS (PARTITION BY period)
)
SELECT period, metro_key, mean_rent_to_income, mean_commute_min_proxy, mean_long45_share, mean_stops_per_km2, mean_zori,
  CASE WHEN b1 > a1 THEN (mean_rent_to_income - a1) / (b1 - a1) END AS norm_rent_to_income,
  CASE WHEN b2 > a2 THEN (mean_commute_min_proxy - a2) / (b2 - a2) END AS norm_commute_min_proxy,
  CASE WHEN b3 > a3 THEN (mean_long45_share - a3) / (b3 - a3) END AS norm_long45_share,
  CASE WHEN b4 > a4 THEN (mean_stops_per_km2 - a4) / (b4 - a4) END AS norm_stops_per_km2,
  CASE WHEN b5 > a5 THEN (mean_zori - a5) / (b5 - a5) END AS norm_zori
FROM r
