"""Running daily totals of ad clicks and impressions, grouped by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoptrail.functions.times import DAY_S, HOUR_S, plus_seconds, start_of_day
from shoptrail.plans.ads.bans import drop_blacklisted
from shoptrail.plans.ads.counts import count_by_area
from shoptrail.session import run_concurrently
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sinks.serving import build_total_entries, build_total_field
from shoptrail.sources.schemas import AD_CLICKS, AD_IMPRESSIONS, BANNED_USERS
from shoptrail.sources.tables import read_table
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from shoptrail.streaming.state import aggregate_daily_totals
from shoptrail.streaming.tables import AREA_TOTALS, CITY_TOTALS

# A HyperLogLog sketch of 2 ** 13 registers takes at most 8 KB and has a standard error of about 1.1 percent.
REACH_SKETCH_BITS = 13

USER_TOTALS = TableSpec(
    "user_ad_counts",
    "date date, user_id bigint, ad_id bigint, click_count bigint, first_click timestamp, last_click timestamp",
    ("date", "user_id", "ad_id"),
)
ON_TIME_TOTALS = TableSpec(
    "on_time_totals", "date date, ad_id bigint, click_count bigint", ("date", "ad_id")
)
AD_REACH = TableSpec(
    "ad_reach",
    "date date, ad_id bigint, impressions bigint, viewers bigint",
    ("date", "ad_id"),
)


def _find_colliding_totals(totals_table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Return unchanged totals whose serving field collides with an updated one due to underscores in area or city."""
    ambiguous_updates = updates.filter("contains(area, '_') OR contains(city, '_')")
    stored_totals = totals_table.read(
        among=ambiguous_updates.select("date", "ad_id")
    ).join(ambiguous_updates, list(CITY_TOTALS.key), "left_anti")
    return (
        stored_totals.select("*", build_total_field())
        .join(ambiguous_updates.select(build_total_field()), "field", "left_semi")
        .drop("field")
    )


def ad_click_totals(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain running click totals per day, area, city and ad, in a table and in the serving store."""
    with StreamRun(spark, source, "ad_click_totals", options) as run:
        totals_table = run.table(CITY_TOTALS)
        store = run.serving_store()

        def publish_totals(updates: DataFrame, _: str) -> None:
            entries = build_total_entries(
                updates.unionByName(_find_colliding_totals(totals_table, updates))
            )
            run_concurrently(
                spark, lambda: totals_table.upsert(updates), lambda: store.put(entries)
            )

        counts = aggregate_daily_totals(
            run.ad_events(AD_CLICKS), ["area", "city", "ad_id"], options.max_delay_s
        )
        run.on_cached_batch("totals", counts, publish_totals)
        run.set_aside_invalid(AD_CLICKS)
    return totals_table.read()


def area_ad_totals(
    spark: SparkSession,
    source: str,
    blacklist_folder: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain daily click totals per area and ad, excluding blacklisted users.

    The blacklist combines the source's banned users table with another job's live blacklist, if `blacklist_folder` is
    set. Both are reloaded for every batch, so changes apply without a restart.
    """
    live_blacklist = Blacklist(spark, blacklist_folder) if blacklist_folder else None
    with StreamRun(spark, source, "area_ad_totals", options) as run:
        totals_table = run.table(AREA_TOTALS)

        def accumulate_clicks(clicks: DataFrame, commit_id: str) -> None:
            banned_users = read_table(spark, source, BANNED_USERS, refresh=True)
            unbanned_clicks = drop_blacklisted(
                clicks,
                (
                    banned_users.union(live_blacklist.users())
                    if live_blacklist
                    else banned_users
                ),
            )
            totals_table.accumulate(count_by_area(unbanned_clicks), commit_id)

        run.on_batch(
            "totals",
            run.ad_events(AD_CLICKS).select("date", "area", "ad_id", "user_id"),
            accumulate_clicks,
        )
        run.set_aside_invalid(AD_CLICKS)
    return totals_table.read()


def user_ad_counts(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain click counts and first and last click times per day, user and ad, as evidence for bans."""
    with StreamRun(spark, source, "user_ad_counts", options) as run:
        agg_exprs = [
            "count(*) AS click_count",
            "min(ts) AS first_click",
            "max(ts) AS last_click",
        ]
        counts = aggregate_daily_totals(
            run.ad_events(AD_CLICKS),
            ["user_id", "ad_id"],
            options.max_delay_s,
            agg_exprs,
        )
        table = run.upsert_changes(USER_TOTALS, counts)
    return table.read()


def ad_day_close(
    spark: SparkSession,
    source: str,
    grace_s: int = HOUR_S,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Finalize each day's ad totals `grace_s` after midnight, routing later arrivals to the `late_clicks` table.

    Lateness is based on each click's arrival time, so unlike a watermark it does not depend on batch boundaries.
    The stream is stateless: each batch increments the stored totals for open days and leaves closed days unchanged.
    """
    with StreamRun(spark, source, "ad_day_close", options) as run:
        totals_table = run.table(ON_TIME_TOTALS)

        def accumulate_clicks(on_time_clicks: DataFrame, commit_id: str) -> None:
            totals_table.accumulate(
                on_time_clicks.groupBy("date", "ad_id").agg(
                    expr("count(*) AS click_count")
                ),
                commit_id,
            )

        clicks = run.ad_events(AD_CLICKS)
        is_late = col("arrival_time") >= plus_seconds(
            start_of_day("date"), DAY_S + grace_s
        )
        run.on_batch(
            "totals", clicks.filter(~is_late).select("date", "ad_id"), accumulate_clicks
        )
        read_late_clicks = run.append_files(
            "late_clicks", clicks.filter(is_late), "date"
        )

    late_counts = read_late_clicks().selectExpr("date", "ad_id", "0L", "1L")
    combined_counts = (
        totals_table.read().selectExpr("*", "0L AS late_count").union(late_counts)
    )
    return combined_counts.groupBy("date", "ad_id").agg(
        expr("sum(click_count) AS click_count"), expr("sum(late_count) AS late_count")
    )


def ad_live_reach(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Estimate each ad's distinct viewers per day using HyperLogLog, keeping state bounded for any audience size."""
    with StreamRun(spark, source, "ad_live_reach", options) as run:
        viewers_expr = f"hll_sketch_estimate(hll_sketch_agg(user_id, {REACH_SKETCH_BITS})) AS viewers"
        impressions = run.ad_events(AD_IMPRESSIONS)
        reach = aggregate_daily_totals(
            impressions,
            ["ad_id"],
            options.max_delay_s,
            ["count(*) AS impressions", viewers_expr],
        )
        table = run.upsert_changes(AD_REACH, reach)
    return table.read()
