"""Graph analysis of product-to-product click transitions within sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.actions import get_product_clicks
from shoptrail.operators.communities import MAX_SWEEPS, find_communities
from shoptrail.operators.random_walks import page_rank
from shoptrail.operators.timelines import Timelines
from shoptrail.sources.tables import read_actions


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Return edges whose `weight` counts the click transitions from product `src` to a different product `dst`.

    Clicks within a session are ordered by timestamp, then by product ID. Other action types are ignored.
    """
    clicks = get_product_clicks(actions).selectExpr(
        "session_id", "unix_seconds(action_time) AS second", "product_id"
    )
    sessions = Timelines.of(clicks, "session_id", "second")
    with_next = sessions.with_following(["second", "product_id"], ["product_id"]).rows()
    transitions = with_next.selectExpr(
        "product_id AS src", "next_1.product_id AS dst"
    ).filter("src != dst")
    return transitions.groupBy("src", "dst").agg(expr("count(*) AS weight"))


def product_click_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products with weighted PageRank on the click transition graph."""
    return page_rank(
        count_product_transitions(read_actions(spark, source)), iterations, damping
    ).toDF("product_id", "score")


def product_communities(
    spark: SparkSession, source: str, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Detect product communities in the click transition graph, for comparison with the category tree.

    `moves` is a product's weighted degree (incoming plus outgoing transitions), and `community_id` is the smallest
    product ID in the community. Products are reassigned until convergence, with a warning if `max_sweeps` is reached
    first.
    """
    communities = find_communities(
        count_product_transitions(read_actions(spark, source)), max_sweeps=max_sweeps
    )
    return communities.toDF("product_id", "moves", "community_id")
