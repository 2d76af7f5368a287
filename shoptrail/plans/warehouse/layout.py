"""Normalize and compact the raw clickstream into tables partitioned by day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from shoptrail.functions.actions import (
    INVALID_DAY,
    filter_valid_dates,
    decode_actions,
    filter_valid_session_actions,
    with_day_partition,
)
from shoptrail.functions.times import parse_date, parse_time
from shoptrail.operators.skew import GroupStats, count_copies
from shoptrail.session import run_concurrently
from shoptrail.sinks.daily_files import meets_min_file_size, replace_days
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.schemas import ACTIONS, SCHEMAS
from shoptrail.sources.tables import read_in_small_splits, read_table
from shoptrail.workspace import resolve_output_folder

QUARANTINE = TableSpec("action_quarantine", f"{SCHEMAS[ACTIONS]}, reason string")


def find_invalid_actions(raw_actions: DataFrame) -> DataFrame:
    """Return raw rows with an invalid date, invalid time or null session id, adding the first failure as `reason`."""
    reason = (
        when(parse_date("date").isNull(), "bad_date")
        .when(parse_time("action_time").isNull(), "bad_time")
        .when(raw_actions["session_id"].isNull(), "no_session")
    )
    return raw_actions.withColumn("reason", reason).filter("reason IS NOT NULL")


def normalize_actions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode the raw clickstream into the typed `actions` table, partitioned by date, and quarantine invalid rows."""
    raw_actions = read_table(spark, source, ACTIONS)
    folder = resolve_output_folder(spark, output)
    normalized_actions, _ = run_concurrently(
        spark,
        lambda: replace_days(
            filter_valid_dates(
                filter_valid_session_actions(decode_actions(raw_actions))
            ),
            f"{folder}/actions",
            "date",
        ),
        lambda: KeyedTable(spark, folder, QUARANTINE).overwrite(
            find_invalid_actions(raw_actions)
        ),
    )
    return normalized_actions


def compact_actions(
    spark: SparkSession,
    source: str,
    days: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the clickstream and compact each day partition into a small number of files.

    If `days` is given, only those partitions are rewritten. Rows without a valid date go to the 'invalid' partition.
    Other jobs can use the `output` folder as their source. Returns row counts per day before and after deduplication.
    """
    folder = resolve_output_folder(spark, output)
    if folder == source.rstrip("/"):
        raise ValueError("the compacted table needs a folder other than its source")
    actions = with_day_partition(read_in_small_splits(spark, source, ACTIONS))
    if days:
        actions = actions.filter(col("day").isin(*days))
    if days and INVALID_DAY not in days:
        # Filter on the stored `date` column for predicate pushdown, which the derived `day` column does not allow.
        actions = actions.filter(col("date").isin(*days))

    day_stats = GroupStats(actions, "day")
    path = f"{folder}/{ACTIONS}.parquet"
    # Write directly from the deduplication tasks, and rebalance only if that would produce small files.
    if meets_min_file_size(spark, day_stats.full_task_bytes):
        compacted_actions = replace_days(
            count_copies(actions, day_stats).drop("copies"),
            path,
            "day",
            rebalance=False,
        )
    else:
        compacted_actions = replace_days(
            count_copies(actions).drop("copies"), path, "day"
        )
    input_counts = day_stats.sizes.selectExpr("day", "row_count AS rows_in")
    output_counts = compacted_actions.groupBy("day").agg(expr("count(*) AS rows_out"))
    return input_counts.join(output_counts, "day").selectExpr(
        "*", "rows_in - rows_out AS rows_removed"
    )
