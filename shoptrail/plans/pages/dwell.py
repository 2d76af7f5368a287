"""Page dwell time: the time from an action to the next in its session. Undefined for a session's last action."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.defaults import END_DATE, START_DATE
from shoptrail.plans.pages.hops import page_hops, page_steps
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sinks.results import Destination, ResultStore
from shoptrail.sources.tables import read_actions

PERCENTILES = (50, 90, 99)

PAGE_DWELL_TIME = TableSpec(
    "page_dwell_time",
    "task_id string, page_id bigint, dwell_count bigint, avg_dwell_ms bigint",
    ("task_id", "page_id"),
)


def _get_dwell_times(actions: DataFrame) -> DataFrame:
    return page_hops(page_steps(actions)).withColumnRenamed("from_page", "page_id")


def mean_dwell(actions: DataFrame) -> DataFrame:
    """Return each page's dwell count and mean dwell time in whole milliseconds. Outliers are not capped."""
    return (
        _get_dwell_times(actions)
        .groupBy("page_id")
        .agg(
            expr("sum(hops) AS dwell_count"),
            expr(
                "cast(sum(gap_s * hops) AS decimal(30)) * 1000 div sum(hops) AS avg_dwell_ms"
            ),
        )
    )


def dwell_percentiles(actions: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 dwell times for each page.

    Dwell times are whole seconds, so each page's histogram stays small at any row count and gives exact percentiles.
    """
    histogram = (
        _get_dwell_times(actions)
        .groupBy("page_id", "gap_s")
        .agg(expr("sum(hops) AS dwells"))
    )
    page_window = Window.partitionBy("page_id")
    cumulative_counts = histogram.withColumns(
        {
            "dwell_count": F.sum("dwells").over(page_window),
            "so_far": F.sum("dwells").over(page_window.orderBy("gap_s")),
        }
    )
    return cumulative_counts.groupBy("page_id", "dwell_count").agg(
        *[
            expr(
                f"min(if(so_far * 100 >= dwell_count * {p}, gap_s, NULL)) * 1000 AS p{p}_ms"
            )
            for p in PERCENTILES
        ]
    )


def page_dwell_time(
    spark: SparkSession,
    source: str,
    start_date: str | None = START_DATE,
    end_date: str | None = END_DATE,
    destination: Destination = Destination(),
) -> DataFrame:
    """Compute the mean dwell time per page and write it to the page_dwell_time table."""
    means = mean_dwell(read_actions(spark, source, start_date, end_date))
    return ResultStore(spark, destination).save_run(
        PAGE_DWELL_TIME, means, (source, start_date, end_date)
    )


def approx_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return dwell time percentiles per page, which are less sensitive to idle sessions than the mean."""
    return dwell_percentiles(read_actions(spark, source))
