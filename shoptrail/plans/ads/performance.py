"""Ad performance reports: click-through rate, order attribution, lift and audience overlap."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, hll_sketch_agg, lit

from shoptrail.functions.times import DAY_S, date_literal
from shoptrail.operators.joins import pair_in_blocks
from shoptrail.operators.timelines import Timelines
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.schemas import BANNED_USERS, USERS
from shoptrail.sources.tables import (
    read_actions,
    read_ad_clicks,
    read_ad_impressions,
    read_table,
)
from shoptrail.workspace import checkpoint_with_metrics, materialize_as_parquet

# Overlap combines three estimates by inclusion-exclusion, so each needs a low error: 0.8% with 2 ** 14 registers.
AUDIENCE_SKETCH_BITS = 14
# Approximate maximum ads per self-join block. Smaller blocks are used if needed to give each task several block pairs.
ADS_PER_BLOCK = 200


def ad_click_through_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report each ad's daily impressions, audience and click-through rate, excluding blacklisted users.

    Clicks are not matched to individual impressions, so the rate can exceed 1.
    """
    events = read_ad_impressions(spark, source).selectExpr("*", "false AS is_click")
    events = events.unionByName(
        read_ad_clicks(spark, source).selectExpr("*", "true AS is_click")
    )
    totals = (
        events.groupBy("date", "ad_id", "user_id")
        .agg(
            expr("count_if(NOT is_click) AS shown"),
            expr("count_if(is_click) AS clicked"),
        )
        .join(read_table(spark, source, BANNED_USERS), "user_id", "left_anti")
        .groupBy("date", "ad_id")
        .agg(
            expr("sum(shown) AS impressions"),
            expr("count_if(shown > 0) AS viewers"),
            expr("sum(clicked) AS clicks"),
            expr("count_if(clicked > 0) AS clickers"),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(clicks, impressions) AS click_rate",
        "try_divide(impressions, viewers) AS frequency",
    )


def attribute_orders(
    actions: DataFrame, clicks: DataFrame, lookback_s: int = DAY_S
) -> DataFrame:
    """Aggregate orders per ad using last-click attribution within `lookback_s`, breaking ties by lowest ad ID."""
    orders = actions.filter("kind = 'order'")
    events = clicks.select("user_id", "ts", "ad_id").union(
        orders.selectExpr("user_id", "action_time", "NULL")
    )
    timelines = Timelines.of(
        events.selectExpr("user_id", "unix_millis(ts) AS ms", "ad_id"),
        "user_id",
        "ms",
        1000,
    )
    last_click = {
        "click": "if(ad_id IS NULL, NULL, struct(ms, -ad_id AS priority, ad_id))"
    }
    matched = timelines.with_earlier_max("ms", last_click, inclusive=True).rows()
    return (
        matched.filter(f"ad_id IS NULL AND ms - click.ms <= {lookback_s * 1000}")
        .groupBy(expr("click.ad_id AS ad_id"))
        .agg(
            expr("sum(copies) AS orders"),
            expr("count(DISTINCT user_id) AS buyers"),
            expr(
                "sum(copies * double(ms - click.ms)) / sum(copies) / 1000 AS avg_lag_s"
            ),
        )
    )


def ad_order_attribution(
    spark: SparkSession, source: str, lookback_s: int = DAY_S
) -> DataFrame:
    """Attribute each order to the last ad the user clicked within the lookback window (one day by default)."""
    return attribute_orders(
        read_actions(spark, source), read_ad_clicks(spark, source), lookback_s
    )


def ad_exposure_lift(
    spark: SparkSession,
    source: str,
    first_day: str = "2019-06-24",
    exposure_days: int = 7,
    outcome_days: int = 7,
) -> DataFrame:
    """Estimate each ad's conversion lift by comparing its viewers with equally active unexposed users.

    Registered users are matched on their number of active days before `first_day`. Impressions are counted for
    `exposure_days` from that date, and orders for the following `outcome_days`. Lift excludes unmatched viewers.
    """
    day_offset = datediff("date", date_literal(first_day))
    is_conversion = day_offset.between(
        exposure_days, exposure_days + outcome_days - 1
    ) & (col("kind") == "order")
    activity = (
        read_actions(spark, source)
        .filter((day_offset < 0) | is_conversion)
        .select("user_id", day_offset.alias("day"))
        .distinct()
    )
    activity = activity.groupBy("user_id").agg(
        expr("count_if(day < 0) AS level"), expr("max(day) >= 0 AS bought")
    )
    registered = read_table(spark, source, USERS).select("user_id")
    users = materialize_as_parquet(
        registered.join(activity, "user_id", "left").fillna(
            {"level": 0, "bought": False}
        )
    )

    exposures = (
        read_ad_impressions(spark, source)
        .filter(day_offset.between(0, exposure_days - 1))
        .select("ad_id", "user_id")
    )
    audiences = exposures.distinct().join(users, "user_id").groupBy("ad_id", "level")
    audiences = audiences.agg(
        expr("count(*) AS viewers"), expr("count_if(bought) AS buyers")
    )
    level_totals = users.groupBy("level").agg(
        expr("count(*) AS peers"), expr("count_if(bought) AS peer_buyers")
    )
    # Derive control counts by subtracting viewers from each activity level's totals to avoid listing controls per ad.
    totals = (
        audiences.join(level_totals, "level")
        .groupBy("ad_id")
        .agg(
            expr("sum(viewers) AS viewers"),
            expr("sum(if(peers > viewers, viewers, 0)) AS matched_viewers"),
            expr("sum(if(peers > viewers, buyers, 0)) AS buyers"),
            expr(
                "coalesce(sum(viewers * try_divide(peer_buyers - buyers, peers - viewers)), 0) AS expected_buyers"
            ),
        )
    )
    return totals.selectExpr("*", "try_divide(buyers, expected_buyers) AS lift")


def approx_ad_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of ads, for campaign planning.

    The log is reduced to one small HyperLogLog sketch per ad, so the comparison cost is independent of audience size.
    """
    sketches = read_ad_impressions(spark, source).groupBy("ad_id")
    sketches = sketches.agg(
        hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("sketch")
    )
    audiences, (num_ads,) = checkpoint_with_metrics(
        sketches.selectExpr("*", "hll_sketch_estimate(sketch) AS users"), "count(*)"
    )
    num_blocks = max(
        math.ceil(num_ads / ADS_PER_BLOCK),
        math.isqrt(16 * get_shuffle_partitions(spark)),
    )
    pairs = pair_in_blocks(audiences, [], "ad_id", lit(num_blocks))
    union_estimate = "hll_sketch_estimate(hll_union(a.sketch, b.sketch))"
    sizes = pairs.selectExpr(
        "*",
        f"least(greatest({union_estimate}, a.users, b.users), a.users + b.users) AS either_users",
    )
    return sizes.selectExpr(
        "a.ad_id AS ad_a",
        "b.ad_id AS ad_b",
        "either_users",
        "a.users + b.users - either_users AS both_users",
    )
