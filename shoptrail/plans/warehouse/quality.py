"""Data quality checks for the raw clickstream."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from shoptrail.functions.actions import ID_LIST_COLUMNS
from shoptrail.functions.lists import has_invalid_id
from shoptrail.functions.times import day_of, parse_date, parse_time
from shoptrail.operators.skew import count_copies
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from shoptrail.sources.tables import read_in_small_splits, read_table


def _count_format_errors(raw_df: DataFrame) -> DataFrame:
    parsed_df = raw_df.withColumns(
        {"date": parse_date("date"), "action_time": parse_time("action_time")}
    )
    action_type_count = """
        int(click_category_id != -1) + int(search_keyword IS NOT NULL)
        + int(order_category_ids IS NOT NULL) + int(pay_category_ids IS NOT NULL)
    """
    return parsed_df.agg(
        expr("count(*) AS total_rows"),
        expr("count_if(date IS NULL) AS bad_date"),
        expr("count_if(action_time IS NULL) AS bad_time"),
        expr("count_if(session_id IS NULL) AS no_session"),
        count_if(col("date") != day_of("action_time")).alias("date_mismatch"),
        expr(f"count_if({action_type_count} > 1) AS several_kinds"),
        count_if(
            reduce(or_, [has_invalid_id(col(name)) for name in ID_LIST_COLUMNS])
        ).alias("bad_list"),
    )


def _count_unmatched_ids(
    ids: DataFrame, dimension_df: DataFrame, check_name: str
) -> DataFrame:
    unmatched_df = (
        ids.groupBy(ids.columns).count().join(dimension_df, ids.columns, "left_anti")
    )
    return unmatched_df.selectExpr(f"coalesce(sum(count), 0) AS {check_name}")


def _count_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    return count_copies(raw_df).selectExpr(
        "coalesce(sum(copies - 1), 0) AS repeated_row"
    )


def check_actions(
    raw_df: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the number of failing raw rows for each `check_name`. A row can fail multiple checks."""
    clicked_product_ids = raw_df.filter("click_product_id != -1").selectExpr(
        "click_product_id AS product_id"
    )
    check_results = [
        _count_format_errors(raw_df),
        _count_unmatched_ids(raw_df.select("user_id"), users, "unknown_user"),
        _count_unmatched_ids(raw_df.select("city_id"), cities, "unknown_city"),
        _count_unmatched_ids(clicked_product_ids, products, "unknown_product"),
        _count_duplicate_rows(raw_df),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        check_results,
    )
    metrics_df = combined_df.selectExpr(
        *[f"max({name}) AS {name}" for name in combined_df.columns]
    )
    report_df = metrics_df.unpivot("total_rows", None, "check_name", "failed_rows")
    return report_df.select("check_name", "failed_rows", "total_rows")


def action_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Validate the formats and referential integrity of the raw clickstream before downstream reports use it."""
    dimensions = [
        read_table(spark, source, table) for table in (USERS, PRODUCTS, CITIES)
    ]
    return check_actions(read_in_small_splits(spark, source, ACTIONS), *dimensions)
