"""Run the four standard batch reports in a single application."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.defaults import CHECKOUT_FLOW, END_DATE, START_DATE
from shoptrail.plans.categories.popularity import (
    TOP_CATEGORIES,
    TOP_CATEGORY_SESSIONS,
    rank_categories,
    rank_sessions_of,
)
from shoptrail.plans.pages.conversion import PAGE_CONVERSION, flow_conversion
from shoptrail.plans.pages.dwell import PAGE_DWELL_TIME, mean_dwell
from shoptrail.plans.warehouse.catalog import load_tables
from shoptrail.session import run_concurrently
from shoptrail.sinks.results import Destination, ResultStore
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import CATALOG_PREFIX, read_actions


def _to_summary_rows(
    df: DataFrame,
    report_name: str,
    item_col: str,
    value_col: str,
    detail_expr: str = "''",
) -> DataFrame:
    return df.selectExpr(
        f"'{report_name}' AS report",
        f"{item_col} AS item_id",
        f"string({detail_expr}) AS detail",
        f"double({value_col}) AS value",
    )


def offline_report_run(
    spark: SparkSession,
    source: str,
    database: str = "shoptrail",
    start_date: str | None = START_DATE,
    end_date: str | None = END_DATE,
    flow: Sequence[int] = CHECKOUT_FLOW,
    destination: Destination = Destination(),
) -> DataFrame:
    """Run the category, session, conversion and dwell time reports on the catalog's clickstream under one task id.

    A folder source is loaded into `database` first; a `catalog:<database>` source is read directly. Each report is
    written to its own table. Returns the primary metric of every row written by this run.
    """
    store = ResultStore(spark, destination)
    if not source.startswith(CATALOG_PREFIX):
        load_tables(spark, source, database, [ACTIONS])
        source = CATALOG_PREFIX + database
    actions = read_actions(spark, source, start_date, end_date)

    with store.run(
        "offline_report_run", source, start_date, end_date, *flow
    ) as task_id:

        def save_rankings() -> tuple[DataFrame, DataFrame]:
            top_categories = store.save(
                TOP_CATEGORIES, rank_categories(actions), task_id
            )
            return top_categories, store.save(
                TOP_CATEGORY_SESSIONS,
                rank_sessions_of(actions, top_categories),
                task_id,
            )

        (categories, sessions), conversion, dwell = run_concurrently(
            spark,
            save_rankings,
            lambda: store.save(
                PAGE_CONVERSION, flow_conversion(actions, flow), task_id
            ),
            lambda: store.save(PAGE_DWELL_TIME, mean_dwell(actions), task_id),
        )
    summaries = [
        _to_summary_rows(categories, "categories", "category_id", "click_count"),
        _to_summary_rows(
            sessions, "sessions", "category_id", "click_count", "session_id"
        ),
        _to_summary_rows(conversion, "conversion", "from_page", "rate", "to_page"),
        _to_summary_rows(dwell, "dwell", "page_id", "avg_dwell_ms"),
    ]
    return reduce(DataFrame.union, summaries)
