"""Decode raw clickstream rows into the typed actions used by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from shoptrail.functions.lists import parse_ids
from shoptrail.functions.nulls import filter_not_null
from shoptrail.functions.times import parse_date, parse_time

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Extra column present when the raw clickstream is partitioned by day. `date` cannot be the partition column because
# partition paths do not distinguish empty strings from nulls. All rows without a valid date share one partition.
DAY_PARTITION_COLUMN = "day"
INVALID_DAY = "invalid"

# Some rows populate the columns of several action kinds; the first matching branch takes precedence.
_ACTION_KIND_SQL = """
    CASE WHEN click_category_id != -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'payment'
         WHEN search_keyword IS NOT NULL THEN 'search'
         ELSE 'view' END
"""


def decode_actions(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse raw rows into typed columns and add `kind`. Invalid dates, invalid times and -1 ids become null.

    Id lists become arrays. No rows are dropped, and column pruning skips decoding of columns unused downstream.
    `extra_cols` are evaluated against the raw row and appended last.
    """
    return raw_df.select(
        parse_date("date").alias("date"),
        "user_id",
        "session_id",
        "page_id",
        parse_time("action_time").alias("action_time"),
        expr(f"{_ACTION_KIND_SQL} AS kind"),
        "search_keyword",
        expr("nullif(click_category_id, -1) AS click_category_id"),
        expr("nullif(click_product_id, -1) AS click_product_id"),
        *[parse_ids(name).alias(name) for name in ID_LIST_COLUMNS],
        "city_id",
        *extra_cols,
    )


def in_date_range(
    start_date: str | None, end_date: str | None, column: str = "date"
) -> Column:
    """Build an inclusive range predicate on the raw date string, allowing pushdown. Empty bounds are ignored."""
    condition = lit(True)
    date = col(column).cast("string")
    if start_date:
        condition &= date >= start_date
    if end_date:
        condition &= date <= end_date
    return condition


def with_day_partition(raw_df: DataFrame) -> DataFrame:
    """Add the day partition column to the raw clickstream."""
    return raw_df.withColumn(
        DAY_PARTITION_COLUMN,
        when(parse_date("date").isNull(), INVALID_DAY).otherwise(col("date")),
    )


def filter_by_date_range(
    raw_df: DataFrame, start_date: str | None, end_date: str | None
) -> DataFrame:
    """Filter raw rows with `in_date_range`, pruning partitions if the input is partitioned by day."""
    if DAY_PARTITION_COLUMN in raw_df.columns:
        is_invalid = col(DAY_PARTITION_COLUMN).cast("string") == INVALID_DAY
        raw_df = raw_df.filter(
            in_date_range(start_date, end_date, DAY_PARTITION_COLUMN) | is_invalid
        )
    return raw_df.filter(in_date_range(start_date, end_date))


def filter_valid_times(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid timestamp."""
    return filter_not_null(actions, "action_time")


def filter_valid_session_actions(actions: DataFrame) -> DataFrame:
    """Keep actions that can be ordered within a session: those with a session id and a valid timestamp."""
    return filter_valid_times(actions.filter("session_id IS NOT NULL"))


def filter_valid_dates(actions: DataFrame) -> DataFrame:
    """Keep actions with a valid date."""
    return filter_not_null(actions, "date")


def get_category_clicks(actions: DataFrame) -> DataFrame:
    """Return click actions, with the clicked category as `category_id`."""
    return actions.filter("kind = 'click'").withColumnRenamed(
        "click_category_id", "category_id"
    )


def get_product_clicks(actions: DataFrame) -> DataFrame:
    """Return clicks that have a product id, with the clicked ids as `category_id` and `product_id`."""
    clicks = get_category_clicks(actions).withColumnRenamed(
        "click_product_id", "product_id"
    )
    return clicks.filter("product_id IS NOT NULL")


def get_order_baskets(actions: DataFrame, ids_col: str) -> DataFrame:
    """Return one row per order with a non-empty `ids_col`, with its distinct ids sorted ascending as `items`."""
    baskets = actions.filter("kind = 'order'").selectExpr(
        f"sort_array(array_distinct({ids_col})) AS items"
    )
    return baskets.filter("size(items) > 0")


def kind_counts(**kinds: str) -> list[Column]:
    """Return aggregates that count rows by kind, as in `kind_counts(clicks="click")`."""
    return [
        expr(f"count_if(kind = '{kind}') AS {name}") for name, kind in kinds.items()
    ]


def search_term() -> Column:
    """Return the trimmed, lower-cased search keyword, or null for non-search actions."""
    return expr("CASE WHEN kind = 'search' THEN lower(trim(search_keyword)) END")
