"""Per-account activity profiles and detection of accounts with similar behaviour."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from shoptrail.functions.actions import (
    get_category_clicks,
    kind_counts,
    get_product_clicks,
)
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.similarity import similar_sets
from shoptrail.sources.schemas import BANNED_USERS, USERS
from shoptrail.sources.tables import read_actions, read_ad_clicks, read_table


def _aggregate_user_activity(actions: DataFrame) -> DataFrame:
    kinds = {"clicks": "click", "orders": "order", "payments": "payment"}
    session_day_counts = actions.groupBy("user_id", "session_id", "date").agg(
        *kind_counts(**kinds)
    )
    return session_day_counts.groupBy("user_id").agg(
        expr("count(DISTINCT session_id) AS sessions"),
        expr("count(DISTINCT date) AS active_days"),
        expr("max(date) AS last_date"),
        *[expr(f"sum({name}) AS {name}") for name in kinds],
    )


def _get_favourite_categories(actions: DataFrame) -> DataFrame:
    click_counts = (
        get_category_clicks(actions).groupBy("user_id", "category_id").count()
    )
    top_categories = top_per_group(
        click_counts, ["user_id"], [desc("count"), "category_id"], 1
    )
    return top_categories.selectExpr("user_id", "category_id AS top_category_id")


def user_activity_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build one profile row per registered user, active or not, from the clickstream, ad clicks and the blacklist."""
    actions = read_actions(spark, source)
    profile_dfs = [
        read_table(spark, source, USERS).select("user_id"),
        _aggregate_user_activity(actions),
        _get_favourite_categories(actions),
        read_ad_clicks(spark, source)
        .groupBy("user_id")
        .agg(expr("count(*) AS ad_clicks")),
        read_table(spark, source, BANNED_USERS).selectExpr("user_id", "true AS banned"),
    ]
    profiles = reduce(lambda acc, df: acc.join(df, "user_id", "left"), profile_dfs)
    return profiles.fillna(
        0, ["sessions", "active_days", "clicks", "orders", "payments", "ad_clicks"]
    ).fillna(False)


def scripted_account_pairs(
    spark: SparkSession, source: str, min_similarity: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find all pairs of accounts that click nearly the same products, a sign of bots inflating rankings.

    Pairs are scored by the Jaccard similarity of their sets of clicked products.
    """
    product_clicks = get_product_clicks(read_actions(spark, source)).selectExpr(
        "user_id AS owner", "product_id AS item"
    )
    pairs = similar_sets(product_clicks.distinct(), min_similarity, min_products)
    return pairs.toDF("user_a", "user_b", "shared_products", "similarity")
