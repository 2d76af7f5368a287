"""Streaming jobs that maintain a live blacklist and use it to filter ad clicks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.defaults import BAN_THRESHOLD
from shoptrail.functions.times import day_of
from shoptrail.plans.ads.counts import rank_ads, roll_up_cities
from shoptrail.session import run_concurrently
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.streaming.gate import BlacklistFilter
from shoptrail.streaming.rankings import get_ranking_candidates
from shoptrail.streaming.runtime import PREVIEW_ROWS, StreamOptions, StreamRun
from shoptrail.streaming.tables import AREA_TOTALS, CITY_TOTALS
from shoptrail.workspace import cached

PASSED_CLICK_SCHEMA = "shard bigint, log_offset bigint, ts timestamp, area string, city string, user_id bigint, ad_id bigint"
MONITORED_TOP_ADS = TableSpec(
    "area_top_ads",
    "date date, area string, ad_id bigint, click_count bigint, city_count bigint, rank bigint",
    ("date", "area", "rank"),
)

_COUNTED_OUTCOMES = {
    "passed_clicks": "passed",
    "outside_drops": "outside",
    "earned_drops": "earned",
}
GATE_OUTCOMES = TableSpec(
    "gate_outcomes",
    "arrival_date date, user_id bigint, passed_clicks bigint, outside_drops bigint, earned_drops bigint",
    ("arrival_date", "user_id"),
    tuple(f"sum({name}) AS {name}" for name in _COUNTED_OUTCOMES),
)


def ad_blacklist(
    spark: SparkSession,
    source: str,
    threshold: int = BAN_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a live blacklist of users who click one ad `threshold` times in a day, and drop their later clicks."""
    with StreamRun(spark, source, "ad_blacklist", options) as run:
        click_filter = BlacklistFilter(run, threshold)
        click_filter.start()
    bans = click_filter.earned_bans.read().unionByName(
        click_filter.outside_bans(), allowMissingColumns=True
    )
    return bans.groupBy("user_id").agg(
        expr("bool_and(banned_from IS NOT NULL) AS newly_banned")
    )


def gate_ad_clicks(
    spark: SparkSession,
    source: str,
    threshold: int = BAN_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Filter out clicks from blacklisted users while updating the blacklist from the same stream."""
    with StreamRun(spark, source, "gate_ad_clicks", options) as run:
        passed_click_log = run.event_log("passed_clicks", PASSED_CLICK_SCHEMA, "ts")

        def append_passed_clicks(clicks: DataFrame, commit_id: str) -> None:
            passed_click_log.append(clicks.filter("outcome = 'passed'"), commit_id)

        BlacklistFilter(run, threshold).start(
            append_passed_clicks, keep=["ts", "area", "city"]
        )
    return passed_click_log.read().drop("day")


def start_shared_blacklist_filter(
    run: StreamRun, blacklist_folder: str | None, threshold: int = BAN_THRESHOLD
) -> KeyedTable:
    """Filter a run's clicks using only the stored blacklist, and store outcome counts by arrival date and user."""
    outcomes = run.table(GATE_OUTCOMES)
    count_exprs = [
        expr(f"count_if(outcome = '{outcome}') AS {name}")
        for name, outcome in _COUNTED_OUTCOMES.items()
    ]

    def update_outcome_counts(clicks: DataFrame, commit_id: str) -> None:
        grouped_clicks = clicks.groupBy(
            day_of("arrival_time").alias("arrival_date"), "user_id"
        )
        outcomes.upsert(grouped_clicks.agg(*count_exprs), commit_id=commit_id)

    BlacklistFilter(run, threshold, blacklist_folder, source_bans=False).start(
        update_outcome_counts
    )
    return outcomes


def shared_blacklist_gate(
    spark: SparkSession,
    source: str,
    blacklist_folder: str | None = None,
    threshold: int = BAN_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Filter clicks against a blacklist that other writers update concurrently, and count dropped clicks by ban type.

    The job adds its own bans to the same blacklist in `blacklist_folder` and prints the first clicks of each batch.
    """
    if options.preview_rows is None:
        options = replace(options, preview_rows=PREVIEW_ROWS)
    with StreamRun(spark, source, "shared_blacklist_gate", options) as run:
        outcomes = start_shared_blacklist_filter(run, blacklist_folder, threshold)
    return outcomes.read()


def ad_traffic_monitor(
    spark: SparkSession,
    source: str,
    threshold: int = BAN_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply the live blacklist, then update city totals, area totals and top ads in one streaming application.

    Each micro-batch updates all tables from the pre-batch snapshot of the city totals, so replaying it after a failure
    at any point restores consistency. Returns the top ads.
    """
    with StreamRun(spark, source, "ad_traffic_monitor", options) as run:
        city_table, area_table, top_ads = (
            run.table(spec) for spec in (CITY_TOTALS, AREA_TOTALS, MONITORED_TOP_ADS)
        )

        def update_totals(clicks: DataFrame, commit_id: str) -> None:
            passed_df = clicks.filter("outcome = 'passed'").selectExpr(
                *CITY_TOTALS.key, "1L AS click_count"
            )
            combined_df = city_table.read(
                among=passed_df.drop("city"), before=commit_id
            ).unionByName(passed_df)
            with cached(
                combined_df.groupBy(*CITY_TOTALS.key).agg(
                    expr("sum(click_count) AS click_count")
                )
            ) as city_totals:
                area_totals = roll_up_cities(city_totals)
                run_concurrently(
                    spark,
                    lambda: top_ads.upsert(
                        rank_ads(
                            get_ranking_candidates(
                                top_ads, area_totals, touched=passed_df
                            )
                        ),
                        commit_id=commit_id,
                    ),
                    lambda: area_table.upsert(area_totals, commit_id=commit_id),
                    lambda: city_table.upsert(city_totals, commit_id=commit_id),
                )

        BlacklistFilter(run, threshold).start(update_totals, keep=["area", "city"])
    return top_ads.read()
