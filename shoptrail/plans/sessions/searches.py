"""Search keyword popularity and conversion. Keywords are trimmed and compared case-insensitively."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, spark_partition_id

from shoptrail.functions.actions import search_term
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.skew import repartition_evenly
from shoptrail.operators.timelines import Timelines
from shoptrail.sources.tables import read_actions

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
SKETCH_GROUPS = 256


def count_keyword_conversions(actions: DataFrame) -> DataFrame:
    """Count searches per keyword that are followed by a click or order before the session's next search.

    Only actions with a strictly later timestamp count as following a search.
    """
    # Negate timestamps so that the next event of each type is the maximum over the preceding positions.
    events = actions.filter("kind IN ('search', 'click', 'order')").select(
        "session_id",
        expr("-unix_seconds(action_time) AS countdown"),
        "kind",
        search_term().alias("keyword"),
        "user_id",
    )
    next_event_exprs = {
        f"next_{kind}": f"if(kind = '{kind}', countdown, NULL)"
        for kind in ("search", "click", "order")
    }
    searches = (
        Timelines.of(events, "session_id", "countdown")
        .with_earlier_max("countdown", next_event_exprs)
        .rows()
    )
    count_template = "sum(if(next_{0} IS NOT NULL AND (next_search IS NULL OR next_{0} > next_search), copies, 0))"
    keyword_stats = (
        searches.filter("keyword != ''")
        .groupBy("keyword")
        .agg(
            expr("sum(copies) AS searches"),
            expr("count(DISTINCT user_id) AS users"),
            expr(count_template.format("click")).alias("with_click"),
            expr(count_template.format("order")).alias("with_order"),
        )
    )
    return keyword_stats.selectExpr("*", "with_click / searches AS click_rate")


def search_keyword_performance(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each search keyword leads to a click or an order."""
    return count_keyword_conversions(read_actions(spark, source))


def search_suggestions(
    spark: SparkSession, source: str, limit: int = 5, min_users: int = 2
) -> DataFrame:
    """Build autocomplete suggestions: the top keywords for each prefix, ranked by distinct users."""
    searches = (
        read_actions(spark, source)
        .select(search_term().alias("keyword"), "user_id")
        .filter("keyword != ''")
    )
    counts = (
        searches.groupBy("keyword")
        .agg(expr("count(DISTINCT user_id) AS users"))
        .filter(f"users >= {min_users}")
    )
    prefix_lengths = repartition_evenly(counts).selectExpr(
        "*", "explode(sequence(1, length(keyword))) AS cut"
    )
    completions = prefix_lengths.selectExpr(
        "left(keyword, cut) AS typed", "keyword", "users"
    )
    ranked = top_per_group(completions, ["typed"], [desc("users"), "keyword"], limit)
    return ranked.select("typed", "rank", "keyword", "users")


def approx_hot_keywords(
    spark: SparkSession, source: str, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find keywords with at least `min_share` of all searches, in a single pass without shuffling the long tail.

    The count error is at most `tolerance` times the total number of searches. Keywords less than `tolerance` below
    `min_share` may also be returned.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must be positive and below the share")
    # A frequent-items sketch tracking m items has an error below 3.5 / m of the total. Allocate half the tolerance
    # to that error and the other half to the margin below `min_share`.
    max_tracked = math.ceil(7 / tolerance)
    cutoff = min_share - tolerance / 2

    searches = (
        read_actions(spark, source)
        .select(search_term().alias("keyword"))
        .filter("keyword != ''")
    )
    # Spark cannot combine zero sketches. Add a null keyword, which is not counted, to guarantee at least one.
    searches = searches.union(
        spark.range(1, numPartitions=1).selectExpr("string(NULL)")
    )
    sketches = searches.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(
        expr(f"approx_top_k_accumulate(keyword, {max_tracked}) AS sketch"),
        expr("count(keyword) AS searches"),
    )
    merged = sketches.selectExpr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {math.ceil(2 / cutoff)}) AS frequent",
        "sum(searches) AS total_searches",
    )
    keywords = merged.selectExpr(
        "inline(frequent) AS (keyword, searches)", "total_searches"
    )
    return keywords.filter(
        f"keyword IS NOT NULL AND searches >= total_searches * {cutoff}D"
    )
