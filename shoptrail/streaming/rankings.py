"""Streaming top-N rankings. A late click updates the ranking for its event-time day or hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shoptrail.functions.actions import get_product_clicks, filter_valid_times
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.ads.counts import rank_ads
from shoptrail.session import run_concurrently
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sinks.serving import build_ranking_entries
from shoptrail.sources.schemas import AD_CLICKS, PRODUCTS
from shoptrail.sources.tables import read_table
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from shoptrail.streaming.state import aggregate_daily_totals, count_hourly_clicks

TOP_PRODUCTS = 5

AREA_TOP_ADS = TableSpec(
    "area_top_ads",
    "date date, area string, ad_id bigint, click_count bigint, rank bigint",
    ("date", "area", "rank"),
)
HOURLY_TOP_PRODUCTS = TableSpec(
    "hourly_top_products",
    "hour_start timestamp, product_id bigint, product_name string, click_count bigint, rank bigint",
    ("hour_start", "rank"),
)


def get_ranking_candidates(
    ranking_table: KeyedTable,
    updates: DataFrame,
    item_col: str = "ad_id",
    touched: DataFrame | None = None,
) -> DataFrame:
    """Return ranking candidates for the groups a batch affected: its updated totals plus the stored top items.

    Totals only increase, so an unranked, unchanged item cannot have moved up, and the larger of two totals is the
    more recent. `touched` optionally identifies the affected groups with rows that are cheaper to read than `updates`.
    """
    key_cols = [*(name for name in ranking_table.spec.key if name != "rank"), item_col]
    stored_top_items = ranking_table.read(
        among=updates if touched is None else touched
    ).select(updates.columns)
    max_exprs = [
        F.max(name).alias(name) for name in updates.columns if name not in key_cols
    ]
    return updates.unionByName(stored_top_items).groupBy(key_cols).agg(*max_exprs)


def area_top_ads(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain the three most clicked ads per day and area, in a table and as JSON in the serving store."""
    with StreamRun(spark, source, "area_top_ads", options) as run:
        table = run.table(AREA_TOP_ADS)
        store = run.serving_store()

        def update_ranking(updates: DataFrame, _: str) -> None:
            ranking = rank_ads(get_ranking_candidates(table, updates))
            run_concurrently(
                spark,
                lambda: table.upsert(ranking),
                lambda: store.put(build_ranking_entries(ranking)),
            )

        counts = aggregate_daily_totals(
            run.ad_events(AD_CLICKS), ["area", "ad_id"], options.max_delay_s
        )
        run.on_cached_batch("ranking", counts, update_ranking)
        run.set_aside_invalid(AD_CLICKS)
    return table.read()


def live_top_products(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Maintain the five most clicked products per hour as clickstream files arrive."""
    with StreamRun(spark, source, "live_top_products", options) as run:
        table = run.table(HOURLY_TOP_PRODUCTS)

        def update_ranking(updates: DataFrame, _: str) -> None:
            candidates = get_ranking_candidates(table, updates, "product_id")
            ranking = top_per_group(
                candidates,
                ["hour_start"],
                [desc("click_count"), "product_id"],
                TOP_PRODUCTS,
            )
            table.upsert(
                ranking.join(
                    read_table(spark, source, PRODUCTS, refresh=True),
                    "product_id",
                    "left",
                )
            )

        counts = count_hourly_clicks(
            filter_valid_times(get_product_clicks(run.actions())),
            "action_time",
            "product_id",
            options.max_delay_s,
        )
        run.on_cached_batch("ranking", counts, update_ranking)
    return table.read()
