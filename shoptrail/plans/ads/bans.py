"""Blacklist rules, and batch reports that reconstruct their impact from the retained click log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shoptrail.defaults import BAN_THRESHOLD
from shoptrail.functions.times import interval_start, plus_seconds
from shoptrail.operators.joins import skewed_join
from shoptrail.plans.ads.counts import count_by_user
from shoptrail.sources.schemas import BANNED_USERS
from shoptrail.sources.tables import read_ad_clicks, read_table
from shoptrail.workspace import checkpoint_df, checkpoint_with_metrics

BAN_COUNTER_KEYS = ("date", "user_id", "ad_id")
# A ban takes effect at the end of the arrival-time interval in which its counter reaches the threshold.
BAN_INTERVAL_S = 5


def find_bans(
    clicks: DataFrame, totals: DataFrame, threshold: int, totals_row_count: int
) -> DataFrame:
    """Compute each user's `banned_from`, and the date and ad that triggered the ban, from the latest clicks.

    `totals` holds the `totals_row_count` counters that have reached the threshold, including these clicks. A counter's
    value at the end of an interval is its total minus the clicks in later intervals.
    """
    interval_end = plus_seconds(
        interval_start("arrival_time", BAN_INTERVAL_S), BAN_INTERVAL_S
    ).alias("banned_from")
    clicks_with_totals = skewed_join(
        clicks, totals, BAN_COUNTER_KEYS, lookup_rows=totals_row_count
    )
    interval_counts = clicks_with_totals.groupBy(
        *BAN_COUNTER_KEYS, "click_count", interval_end
    ).count()
    reverse_running_sum = F.sum("count").over(
        Window.partitionBy(*BAN_COUNTER_KEYS).orderBy(desc("banned_from"))
    )
    violations = interval_counts.withColumn(
        "later", reverse_running_sum - col("count")
    ).filter(f"click_count - later >= {threshold}")
    earliest_bans = violations.groupBy("user_id").agg(
        expr("min(struct(banned_from, date, ad_id)) AS ban")
    )
    return earliest_bans.select("user_id", "ban.*")


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop all clicks from users on a stored blacklist, which Spark broadcasts if its files are small enough."""
    return clicks.join(blacklist, "user_id", "left_anti")


def mark_passed(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Flag clicks that arrived while the user was not banned as `passed`. A null `banned_from` means always banned."""
    banned_users = bans.selectExpr("user_id", "banned_from", "true AS listed")
    clicks_with_bans = skewed_join(
        clicks, banned_users, ["user_id"], "left", bans.count()
    )
    return clicks_with_bans.selectExpr(
        *clicks.columns,
        "listed IS NULL OR (arrival_time < banned_from) IS TRUE AS passed",
    )


def ban_audit(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Audit each ban derived from the log, for appeals: start time, triggering ad and date, and clicks dropped."""
    clicks = drop_blacklisted(
        read_ad_clicks(spark, source), read_table(spark, source, BANNED_USERS)
    )
    totals, (totals_row_count,) = checkpoint_with_metrics(
        count_by_user(clicks).filter(f"click_count >= {threshold}"), "count(*)"
    )
    offenders = totals.select("user_id").distinct()
    offender_clicks = checkpoint_df(
        skewed_join(clicks, offenders, ["user_id"], "left_semi", totals_row_count)
    )
    bans = checkpoint_df(
        find_bans(offender_clicks, totals, threshold, totals_row_count)
    )
    clicks_by_user = mark_passed(offender_clicks, bans).groupBy("user_id")
    click_counts = clicks_by_user.agg(
        expr("count_if(passed) AS passed_clicks"),
        expr("count_if(NOT passed) AS dropped_clicks"),
    )
    return bans.join(click_counts, "user_id")


def blacklist_restated_totals(
    spark: SparkSession, source: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Restate daily ad clicks for billing by voiding all clicks from users who are eventually blacklisted.

    This includes clicks from before the ban, which the streaming jobs had accepted.
    """
    banned_users = read_table(spark, source, BANNED_USERS).selectExpr(
        "user_id", "true AS listed"
    )
    counts = count_by_user(read_ad_clicks(spark, source)).join(
        banned_users, "user_id", "left"
    )
    is_void_expr = f"listed IS NOT NULL OR max(click_count) OVER (PARTITION BY user_id) >= {threshold} AS is_void"
    return (
        counts.selectExpr("*", is_void_expr)
        .groupBy("date", "ad_id")
        .agg(
            expr("sum(click_count) AS raw_clicks"),
            expr("sum(if(is_void, click_count, 0)) AS void_clicks"),
            expr("sum(if(is_void, 0, click_count)) AS net_clicks"),
            expr("count_if(is_void) AS void_users"),
        )
    )


def blacklist_threshold_sweep(
    spark: SparkSession,
    source: str,
    thresholds: Sequence[int] = (5, 10, 20, 50, 100, 101, 200),
) -> DataFrame:
    """Report how many users each threshold would blacklist, with their click count and share of all clicks."""
    user_stats = (
        count_by_user(read_ad_clicks(spark, source))
        .groupBy("user_id")
        .agg(expr("max(click_count) AS peak"), expr("sum(click_count) AS clicks"))
    )
    threshold_structs = []
    for threshold in thresholds:
        flagged_clicks = f"coalesce(sum(if(peak >= {threshold}, clicks, 0)), 0)"
        threshold_structs.append(
            f"struct(bigint({threshold}) AS threshold, count_if(peak >= {threshold}) AS users_caught,"
            f" {flagged_clicks} AS clicks_caught, try_divide({flagged_clicks}, sum(clicks)) AS click_share)"
        )
    return user_stats.selectExpr(f"inline(array({', '.join(threshold_structs)}))")
