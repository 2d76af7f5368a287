"""Sliding-window aggregations over ad traffic streams."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds, window

from shoptrail.functions.ad_lines import parse_event_time
from shoptrail.functions.times import (
    HOUR_S,
    interval_start,
    plus_seconds,
    slides_per_window,
)
from shoptrail.session import run_concurrently
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sources.schemas import AD_CLICKS, AD_IMPRESSIONS
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from shoptrail.streaming.state import with_state_watermark

RECENT_ARRIVALS = TableSpec(
    "recent_arrivals",
    "arrival_start timestamp, bucket_start timestamp, click_count bigint",
)
CLICK_TREND = TableSpec(
    "click_trend", "bucket_start timestamp, click_count bigint", ("bucket_start",)
)
CITY_TRAFFIC = TableSpec(
    "city_ad_traffic",
    "window_start timestamp, area string, city string, impressions bigint, clicks bigint",
    ("window_start", "area", "city"),
)
SLIDING_CLICKS = TableSpec(
    "sliding_clicks",
    "window_start timestamp, click_count bigint, user_count bigint",
    ("window_start",),
)


def assign_sliding_windows(
    events: DataFrame, span_s: int, slide_s: int, max_delay_s: int | None
) -> DataFrame:
    """Expand each event into one row per sliding event-time window that contains it, adding `window_start`."""
    windowed = events.withColumn(
        "window_start", window("ts", f"{span_s} seconds", f"{slide_s} seconds")["start"]
    )
    return with_state_watermark(windowed, "window_start", span_s, max_delay_s)


def print_trend(snapshot: DataFrame) -> None:
    """Print every bucket of a snapshot in time order, fetching one partition at a time."""
    buckets = snapshot.orderBy("bucket_start").select(
        unix_seconds("bucket_start"), "click_count"
    )
    print("bucket_start (UTC)  click_count")
    for start, clicks in buckets.toLocalIterator():
        print(
            f"{datetime.fromtimestamp(start, timezone.utc):%Y-%m-%d %H:%M:%S} {clicks}"
        )


def count_arrivals(records: DataFrame, span_s: int, bucket_s: int) -> DataFrame:
    """Count records by arrival-time bucket and event-time bucket. Invalid lines have a null event-time bucket.

    The watermark is on arrival time, so state is evicted for exactly those buckets that have left the window.
    """
    arrival_window = window("arrival_time", f"{bucket_s} seconds")
    return (
        records.withWatermark("arrival_time", f"{span_s} seconds")
        .groupBy(
            arrival_window,
            interval_start(parse_event_time(), bucket_s).alias("bucket_start"),
        )
        .count()
        .selectExpr(
            "window.start AS arrival_start", "bucket_start", "count AS click_count"
        )
    )


def ad_click_trend(
    spark: SparkSession,
    source: str,
    span_s: int = 60,
    bucket_s: int = 10,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the click trend (by default the last minute in ten-second buckets) and return the final snapshot.

    The window ends with the latest arrival-time bucket. Clicks are filtered by arrival time but bucketed by event
    time, so a late click appears in a bucket before the window. Each micro-batch writes the snapshot in time order
    and, in follow or preview mode, prints it in full.
    """
    slides_per_window(span_s, bucket_s)
    with StreamRun(spark, source, "ad_click_trend", options) as run:
        arrivals = run.table(RECENT_ARRIVALS)
        trend = run.table(CLICK_TREND)

        def update_trend(batch_df: DataFrame, _: str) -> None:
            arrival_counts = arrivals.read().unionByName(batch_df)
            cutoff = arrival_counts.select(
                plus_seconds(F.max("arrival_start"), -span_s)
            ).scalar()
            in_window = arrival_counts.filter(col("arrival_start") > cutoff).groupBy(
                "arrival_start", "bucket_start"
            )
            recent_counts = in_window.agg(expr("max(click_count) AS click_count"))
            buckets = recent_counts.filter("bucket_start IS NOT NULL").groupBy(
                "bucket_start"
            )
            snapshot = buckets.agg(expr("sum(click_count) AS click_count"))
            run_concurrently(
                spark,
                lambda: arrivals.overwrite(recent_counts),
                lambda: trend.overwrite(snapshot),
            )
            if options.follow or run.preview_rows:
                print_trend(trend.read())

        run.on_cached_batch(
            "trend",
            count_arrivals(run.records(AD_CLICKS), span_s, bucket_s),
            update_trend,
            preview=False,
        )
        run.set_aside_invalid(AD_CLICKS)
    return trend.read().orderBy("bucket_start")


def city_ad_traffic(
    spark: SparkSession,
    source: str,
    span_s: int = HOUR_S,
    slide_s: int = 600,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream ad impression and click counts per city over sliding event-time windows."""
    with StreamRun(spark, source, "city_ad_traffic", options) as run:
        events = run.ad_events(AD_IMPRESSIONS).selectExpr("*", "false AS is_click")
        events = events.unionByName(
            run.ad_events(AD_CLICKS).selectExpr("*", "true AS is_click")
        )
        agg_exprs = [
            "count_if(NOT is_click) AS impressions",
            "count_if(is_click) AS clicks",
        ]
        windowed = assign_sliding_windows(events, span_s, slide_s, options.max_delay_s)
        table = run.upsert_changes(
            CITY_TRAFFIC, windowed.groupBy(*CITY_TRAFFIC.key).agg(*map(expr, agg_exprs))
        )
        run.set_aside_invalid(AD_IMPRESSIONS)
        run.set_aside_invalid(AD_CLICKS)
    return table.read()


def ad_sliding_minute(
    spark: SparkSession,
    source: str,
    span_s: int = 60,
    slide_s: int = 10,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert click counts and exact distinct user counts for every sliding event-time window."""
    with StreamRun(spark, source, "ad_sliding_minute", options) as run:
        clicks = assign_sliding_windows(
            run.ad_events(AD_CLICKS), span_s, slide_s, options.max_delay_s
        )
        distinct_users = clicks.select("window_start", "user_id").dropDuplicates()
        users_and_clicks = distinct_users.unionByName(
            clicks.select("window_start"), allowMissingColumns=True
        )
        agg_exprs = [
            expr("count_if(user_id IS NULL) AS click_count"),
            expr("count(user_id) AS user_count"),
        ]
        table = run.upsert_changes(
            SLIDING_CLICKS, users_and_clicks.groupBy("window_start").agg(*agg_exprs)
        )
    return table.read()
