"""Page traffic metrics: views, distinct visitors, entries, exits and bounces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from shoptrail.functions.actions import filter_valid_dates, filter_valid_session_actions
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import resolve_output_folder

# A HyperLogLog sketch of 2 ** 13 registers takes at most 8 KB and has a standard error of about 1.1 percent.
SKETCH_BITS = 13

VISITOR_SKETCHES = TableSpec(
    "page_visitor_sketches",
    "date date, page_id bigint, views bigint, visitors binary",
    ("date", "page_id"),
)


def page_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Report views, distinct users, entries, exits, bounces (single-action sessions) and bounce rate per page."""
    actions = read_actions(spark, source)
    page_stats = actions.groupBy("page_id").agg(
        expr("count(*) AS views"), expr("count(DISTINCT user_id) AS users")
    )
    sessions = (
        filter_valid_session_actions(actions)
        .groupBy("session_id")
        .agg(
            expr("min(struct(action_time, page_id)).page_id AS entry_page"),
            expr("max(struct(action_time, page_id)).page_id AS exit_page"),
            expr("count(*) = 1 AS bounced"),
        )
    )
    entry_exit_counts = (
        sessions.selectExpr(
            "bounced",
            "stack(2, entry_page, true, exit_page, false) AS (page_id, enters)",
        )
        .groupBy("page_id")
        .agg(
            expr("count_if(enters) AS entries"),
            expr("count_if(NOT enters) AS exits"),
            expr("count_if(enters AND bounced) AS bounces"),
        )
    )
    traffic = page_stats.join(entry_exit_counts, "page_id", "left").fillna(
        0, ["entries", "exits", "bounces"]
    )
    return traffic.selectExpr("*", "try_divide(bounces, entries) AS bounce_rate")


def sketch_visitors(actions: DataFrame) -> DataFrame:
    """Return the view count and a mergeable HyperLogLog sketch of visitors for each date and page."""
    visitor_sketch = hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors")
    return (
        filter_valid_dates(actions)
        .groupBy("date", "page_id")
        .agg(expr("count(*) AS views"), visitor_sketch)
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct visitors per page using only the sketches."""
    rolling_counts = (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(date, age) AS date"), "page_id")
        .agg(
            expr("max(if(age = 0, views, NULL)) AS views"),
            expr(
                "max(if(age = 0, hll_sketch_estimate(visitors), NULL)) AS daily_visitors"
            ),
            expr("hll_sketch_estimate(hll_union_agg(visitors)) AS weekly_visitors"),
        )
    )
    return rolling_counts.filter("views IS NOT NULL")


def approx_page_visitors(
    spark: SparkSession,
    source: str,
    start_date: str | None = None,
    end_date: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct visitors per page from stored HyperLogLog sketches.

    Sketches in the date range are recomputed and upserted, and the report covers all stored dates. An incremental
    nightly run with the same `output` therefore only needs to read the latest day's actions.
    """
    table = KeyedTable(spark, resolve_output_folder(spark, output), VISITOR_SKETCHES)
    table.upsert(sketch_visitors(read_actions(spark, source, start_date, end_date)))
    return estimate_distinct_visitors(table.read())
