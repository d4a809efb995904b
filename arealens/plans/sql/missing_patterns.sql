WITH c AS (SELECT * FROM {clean} x),
e AS (
SELECT 'zori' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE zori IS NULL
UNION ALL SELECT 'zori' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE zori IS NULL
UNION ALL SELECT 'rent_to_income' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE rent_to_income IS NULL
UNION ALL SELECT 'rent_to_income' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE rent_to_income IS NULL
UNION ALL SELECT 'commute_min_proxy' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE commute_min_proxy IS NULL
UNION ALL SELECT 'commute_min_proxy' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE commute_min_proxy IS NULL
UNION ALL SELECT 'ttw_total' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE ttw_total IS NULL
UNION ALL SELECT 'ttw_total' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE ttw_total IS NULL
UNION ALL SELECT 'stops_per_km2' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE stops_per_km2 IS NULL
UNION ALL SELECT 'stops_per_km2' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE stops_per_km2 IS NULL
UNION ALL SELECT 'renter_share' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE renter_share IS NULL
UNION ALL SELECT 'renter_share' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE renter_share IS NULL
UNION ALL SELECT 'pop_density' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pop_density IS NULL
UNION ALL SELECT 'pop_density' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pop_density IS NULL
UNION ALL SELECT 'pct_car' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pct_car IS NULL
UNION ALL SELECT 'pct_car' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pct_car IS NULL
UNION ALL SELECT 'pct_transit' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pct_transit IS NULL
UNION ALL SELECT 'pct_transit' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pct_transit IS NULL
UNION ALL SELECT 'pct_white' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pct_white IS NULL
UNION ALL SELECT 'pct_white' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pct_white IS NULL
UNION ALL SELECT 'pct_black' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pct_black IS NULL
UNION ALL SELECT 'pct_black' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pct_black IS NULL
UNION ALL SELECT 'pct_hispanic' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE pct_hispanic IS NULL
UNION ALL SELECT 'pct_hispanic' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE pct_hispanic IS NULL
UNION ALL SELECT 'total_pop' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE total_pop IS NULL
UNION ALL SELECT 'total_pop' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE total_pop IS NULL
UNION ALL SELECT 'median_income' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE median_income IS NULL
UNION ALL SELECT 'median_income' AS missing_column, 'income_segment' AS pattern_column, CAST(income_segment AS VARCHAR) AS value FROM c WHERE median_income IS NULL
UNION ALL SELECT 'income_segment' AS missing_column, 'metro_key' AS pattern_column, CAST(metro_key AS VARCHAR) AS value FROM c WHERE income_segment IS NULL
)
SELECT missing_column, pattern_column, value, count(*) AS n FROM e GROUP BY ALL
