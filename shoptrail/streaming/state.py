"""Streaming aggregations and state retention.

By default, events are counted however late they arrive, so state is retained indefinitely. With `max_delay_s`, a key
is evicted once the latest event time is that far past the end of the key's window, and later events for it are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions.times import DAY_S, HOUR_S, interval_start, start_of_day


def with_state_watermark(
    df: DataFrame, start_col: str, duration_s: int, max_delay_s: int | None
) -> DataFrame:
    """If `max_delay_s` is set, add a watermark for state keyed by `start_col` and spanning `duration_s` seconds."""
    return (
        df
        if max_delay_s is None
        else df.withWatermark(start_col, f"{duration_s + max_delay_s} seconds")
    )


def aggregate_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[str],
    window_start: Column,
    duration_s: int,
    max_delay_s: int | None,
) -> DataFrame:
    """Aggregate a stream by `group_cols`, where each group spans `duration_s` seconds from `window_start`.

    `window_start` must be functionally dependent on `group_cols`.
    """
    if max_delay_s is not None:
        df = with_state_watermark(
            df.withColumn("_begins", window_start), "_begins", duration_s, max_delay_s
        )
        group_cols = [*group_cols, "_begins"]
    return df.groupBy(*group_cols).agg(*map(expr, agg_exprs)).drop("_begins")


def aggregate_daily_totals(
    events: DataFrame,
    group_cols: Sequence[str],
    max_delay_s: int | None,
    agg_exprs: Sequence[str] = ("count(*) AS click_count",),
) -> DataFrame:
    """Aggregate a stream of ad events by event date and `group_cols`."""
    return aggregate_running_totals(
        events,
        ["date", *group_cols],
        agg_exprs,
        start_of_day("date"),
        DAY_S,
        max_delay_s,
    )


def count_hourly_clicks(
    clicks: DataFrame, time_col: str, item_col: str, max_delay_s: int | None
) -> DataFrame:
    """Count streamed clicks by `item_col` and the `hour_start` derived from `time_col`."""
    clicks_with_hour = clicks.withColumn("hour_start", interval_start(time_col, HOUR_S))
    agg_exprs = ["count(*) AS click_count"]
    return aggregate_running_totals(
        clicks_with_hour,
        ["hour_start", item_col],
        agg_exprs,
        col("hour_start"),
        HOUR_S,
        max_delay_s,
    )
