"""Site-wide navigation path analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shoptrail.defaults import HOME_PAGE
from shoptrail.functions.lists import join_ids
from shoptrail.operators.graphs import breadth_first_search
from shoptrail.operators.patterns import frequent_sequences, collect_sequences
from shoptrail.operators.random_walks import success_probability
from shoptrail.operators.ranking import top_overall
from shoptrail.plans.pages.hops import (
    PAGE_ORDER,
    page_hops,
    collapse_repeated_pages,
    page_steps,
)
from shoptrail.sources.tables import read_actions


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return each page-to-page transition with its count, distinct sessions, probability and mean time gap."""
    transitions = (
        page_hops(page_steps(read_actions(spark, source)))
        .groupBy("from_page", "to_page")
        .agg(
            expr("sum(hops) AS hops"),
            expr("count(DISTINCT session_id) AS sessions"),
            expr("sum(gap_s * hops) / sum(hops) AS avg_gap_s"),
        )
    )
    probability_expr = "hops / sum(hops) OVER (PARTITION BY from_page) AS probability"
    return transitions.selectExpr(
        "from_page", "to_page", "hops", "sessions", probability_expr, "avg_gap_s"
    )


def top_page_paths(spark: SparkSession, source: str, limit: int = 100) -> DataFrame:
    """Find the most frequent four-page paths. Consecutive repeats of a page are collapsed, and paths may overlap."""
    transitions = collapse_repeated_pages(
        page_steps(read_actions(spark, source))
    ).apply(
        lambda df: df.filter("next_1 IS NOT NULL").selectExpr(
            "* EXCEPT (next_1)", "next_1.page_id AS to_page"
        )
    )
    paths = (
        transitions.with_following(PAGE_ORDER, ["to_page"], depth=2)
        .rows()
        .filter("next_2 IS NOT NULL")
        .groupBy(
            expr("array(page_id, to_page, next_1.to_page, next_2.to_page) AS path")
        )
        .agg(
            expr("count(*) AS occurrences"),
            expr("count(DISTINCT session_id) AS sessions"),
        )
    )
    return top_overall(paths, [desc("occurrences"), "path"], limit).withColumn(
        "path", join_ids(col("path"), "-")
    )


def frequent_page_sequences(
    spark: SparkSession,
    source: str,
    max_pages: int = 5,
    min_sessions: int = 5,
    min_support: float = 0.03,
) -> DataFrame:
    """Mine frequent sequential patterns of two or more pages across sessions. Pages need not be consecutive."""
    steps = collapse_repeated_pages(page_steps(read_actions(spark, source)))
    sequences = collect_sequences(steps, "second", "page_id", max_pages)
    patterns = frequent_sequences(
        sequences, max_pages, min_sessions, min_support
    ).filter("size(items) >= 2")
    return patterns.select(
        join_ids(col("items"), "-").alias("pages"),
        expr("bigint(size(items)) AS page_count"),
        expr("freq AS sessions"),
        "support",
    )


def page_click_depth(
    spark: SparkSession, source: str, home_page: int = HOME_PAGE, min_percent: int = 5
) -> DataFrame:
    """Compute each page's click depth from the home page and its predecessor on the shortest path.

    An edge is included only if it accounts for at least `min_percent` of a page's transitions to other pages.
    Unreachable pages have a null depth.
    """
    actions = read_actions(spark, source)
    hops = (
        page_hops(page_steps(actions))
        .selectExpr("from_page AS src", "to_page AS dst")
        .filter("src != dst")
    )
    counts = (
        hops.groupBy("src", "dst")
        .count()
        .withColumn("leaving", F.sum("count").over(Window.partitionBy("src")))
    )
    edges = counts.filter(f"count * 100 >= leaving * {min_percent}").select(
        "src", "dst"
    )
    depths = breadth_first_search(edges, home_page).toDF("page_id", "depth", "via_page")
    return actions.select("page_id").distinct().join(depths, "page_id", "left")


def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability of reaching an order from each page, using a Markov chain of observed transitions.

    Each session is truncated after its first order, which sorts after other rows with the same second and page.
    """
    steps = (
        page_steps(read_actions(spark, source), "kind = 'order' AS is_order")
        .with_group_min({"first_order": "if(is_order, struct(second, page_id), NULL)"})
        .apply(
            lambda df: df.filter(
                "first_order IS NULL OR struct(second, page_id) <= first_order"
            )
        )
        .with_following([*PAGE_ORDER, "is_order"], ["page_id"])
        .rows()
    )
    # Only duplicates of the first order can follow it at this point, so count that order once.
    transitions = steps.filter("NOT is_order OR next_1 IS NULL").selectExpr(
        "page_id AS src",
        "is_order AS succeeds",
        "stack(2, next_1.page_id, 1L, page_id, if(is_order, 0, copies - 1)) AS (dst, weight)",
    )
    edges = (
        transitions.filter("weight > 0")
        .groupBy("src", "dst", "succeeds")
        .agg(expr("sum(weight) AS weight"))
    )
    return success_probability(edges).toDF("page_id", "views", "order_probability")
