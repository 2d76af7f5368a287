"""Table specs shared by multiple streaming jobs."""

from shoptrail.sinks.keyed_table import TableSpec

CITY_TOTALS = TableSpec(
    "city_ad_totals",
    "date date, area string, city string, ad_id bigint, click_count bigint",
    ("date", "area", "city", "ad_id"),
)
AREA_TOTALS = TableSpec(
    "area_ad_totals",
    "date date, area string, ad_id bigint, click_count bigint",
    ("date", "area", "ad_id"),
)
