"""Column sets of the area tables."""

from __future__ import annotations

# The double-valued measure columns of the landed feed, in delivery order.
NUMERIC_COLUMNS = [
    "zori", "rent_to_income", "long45_share", "long60_share", "commute_min_proxy", "ttw_total",
    "stops_per_km2", "renter_share", "pop_density", "pct_rent_burden_30", "pct_rent_burden_50",
    "pct_commute_lt10", "pct_commute_10_19", "pct_commute_20_29", "pct_commute_30_44",
    "pct_commute_45_59", "pct_commute_60_plus", "pct_drive_alone", "pct_carpool", "pct_car",
    "pct_transit", "pct_walk", "pct_wfh", "pct_white", "pct_black", "pct_asian", "pct_hispanic",
    "pct_other", "total_pop",
]
# Numeric columns plus the parsed income.
MEASURE_COLUMNS = NUMERIC_COLUMNS + ["median_income"]
KEY_COLUMNS = ["metro_key", "zcta", "period"]
CLEAN_COLUMNS = (
    ["metro_key", "zcta", "period", "batch_id", "ingested_at"]
    + NUMERIC_COLUMNS
    + ["median_income", "income_segment", "segment_rank"]
)
GROUP = ["metro_key", "period"]
# Columns whose gaps the missing-value reports follow.
ANALYSIS_COLUMNS = [
    "zori", "rent_to_income", "commute_min_proxy", "ttw_total", "stops_per_km2", "renter_share",
    "pop_density", "pct_car", "pct_transit", "pct_white", "pct_black", "pct_hispanic", "total_pop",
    "median_income", "income_segment",
]
# The main measures shown in distribution views.
MAIN_MEASURES = ["rent_to_income", "commute_min_proxy", "stops_per_km2", "zori", "median_income"]
# Inputs of the affordability-commute index.
INDEX_MEASURES = ["rent_to_income", "commute_min_proxy", "renter_share", "pct_car", "pop_density", "stops_per_km2"]
SHARE_COLUMNS = ["pct_white", "pct_black", "pct_asian", "pct_hispanic", "pct_other"]
