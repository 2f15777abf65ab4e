"""Column names for the area tables. ``pct_`` columns range over 0-100, ``long`` shares over 0-1."""

from arealens.operators.cleaning import CleaningSpec

ROW_ID = "row_id"
METRO = "metro_key"
BY_METRO = (METRO,)
# Composite key: a five-digit code is unique only within its district.
AREA_KEY = ("district_id", "code")

BURDEN = "rent_to_income"
COMMUTE = "commute_min_proxy"
TRANSIT = "stops_per_km2"
INCOME = "median_income"
COMMUTE_SQUARED = {"commute_sq": (COMMUTE, COMMUTE)}
LONG_COMMUTE_PARTS = ("pct_commute_45_59", "pct_commute_60_plus")

# Core measures of every extract schema, in pair plot order.
CORE_MEASURES = (
    BURDEN,
    "long45_share",
    "long60_share",
    COMMUTE,
    "ttw_total",
    "zori",
    TRANSIT,
)
REVISED_MEASURES = (
    BURDEN,
    COMMUTE,
    "renter_share",
    "pct_car",
    "pop_density",
    TRANSIT,
    "zori",
)

RACE_SHARES = {
    "white": "pct_white",
    "black": "pct_black",
    "asian": "pct_asian",
    "hispanic": "pct_hispanic",
    "other": "pct_other",
}

# All measures across the extract schemas, in table column order.
NARROW_MEASURES = (
    BURDEN,
    COMMUTE,
    "ttw_total",
    "zori",
    TRANSIT,
    "long45_share",
    "long60_share",
)
MEASURES = (
    *NARROW_MEASURES,
    "pct_rent_burden_30",
    "pct_rent_burden_50",
    "pct_commute_lt10",
    "pct_commute_10_19",
    "pct_commute_20_29",
    "pct_commute_30_44",
    *LONG_COMMUTE_PARTS,
    "pct_drive_alone",
    "pct_carpool",
    "pct_car",
    "pct_transit",
    "pct_walk",
    "pct_wfh",
    *RACE_SHARES.values(),
    "total_pop",
    INCOME,
    "renter_share",
    "pop_density",
)

INCOME_SEGMENTS = ("Low", "Medium", "High")
EXTRACT_COLUMNS = ("zcta5ce", "period", *MEASURES, "income_segment")
SEGMENT_SPEC = CleaningSpec(categories={"income_segment": INCOME_SEGMENTS})
AREA_SPEC = CleaningSpec(
    MEASURES, times=("period",), categories=SEGMENT_SPEC.categories
)

# Minimum number of complete rows required to fit a model or a trend line.
MIN_MODEL_ROWS = 10
MIN_LINE_ROWS = 6
