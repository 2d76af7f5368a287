"""Item-to-item recommendations. Product similarity is based on the number of transitions between two products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, inline

from shoptrail.defaults import TRAIN_CUTOFF_DATE
from shoptrail.functions.actions import filter_valid_session_actions, get_product_clicks
from shoptrail.functions.times import date_literal, start_of_day
from shoptrail.operators.graphs import add_reverse_edges
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.ranking import number_rows, top_per_group
from shoptrail.plans.products.browsing import count_product_transitions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import checkpoint_df


def nearest_neighbours(actions: DataFrame, neighbours: int) -> DataFrame:
    """Return the top neighbours `dst` of each product `src` by `weight`, the transition count in both directions."""
    transitions = (
        add_reverse_edges(count_product_transitions(actions))
        .groupBy("src", "dst")
        .agg(expr("sum(weight) AS weight"))
    )
    return top_per_group(
        transitions, ["src"], [desc("weight"), "dst"], neighbours
    ).drop("rank")


def _explode_popular_products(popularity: DataFrame, count: int) -> Column:
    """Explode the most popular products into rows of `product_id` and a `score` lower than any learned score."""
    top_products = popularity.orderBy(desc("count"), "product_id").limit(count)
    return inline(
        top_products.selectExpr(
            "collect_list(struct(product_id, -1 / count AS score))"
        ).scalar()
    )


def _top_candidates(candidates: DataFrame, group_col: str, limit: int) -> DataFrame:
    return top_per_group(candidates, [group_col], [desc("score"), "product_id"], limit)


def related_products(
    spark: SparkSession,
    source: str,
    limit: int = 5,
    learn_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Compute related products for each product page: nearest neighbours first, then the most clicked products."""
    cutoff = start_of_day(date_literal(learn_before))
    train_actions = filter_valid_session_actions(read_actions(spark, source)).filter(
        col("action_time") < cutoff
    )
    popularity = checkpoint_df(
        get_product_clicks(train_actions).groupBy("product_id").count()
    )
    fallback = popularity.select(
        expr("product_id AS src"), _explode_popular_products(popularity, limit + 1)
    )
    candidates = fallback.filter("src != product_id").union(
        nearest_neighbours(train_actions, limit)
    )
    top_related = _top_candidates(
        candidates.groupBy("src", "product_id").agg(expr("max(score) AS score")),
        "src",
        limit,
    )
    return top_related.selectExpr(
        "src AS product_id", "rank", "product_id AS related_id"
    )


def _neighbour_candidates(
    actions: DataFrame, user_clicks: DataFrame, popularity: DataFrame, neighbours: int
) -> DataFrame:
    """Score the neighbours of each product that a user clicked.

    Square-root weights stop one heavily clicked product from dominating, and favour products that many users click.
    """
    similarities = nearest_neighbours(actions, neighbours).selectExpr(
        "src",
        "dst AS product_id",
        "weight / sqrt(sum(weight) OVER (PARTITION BY src)) AS closeness",
    )
    with_popularity = skewed_join(similarities, popularity, ["product_id"])
    neighbour_scores = with_popularity.selectExpr(
        "src", "product_id", "closeness * sqrt(count) AS vote"
    )
    src_clicks = user_clicks.selectExpr("user_id", "product_id AS src", "clicks")
    return skewed_join(src_clicks, neighbour_scores, ["src"]).selectExpr(
        "user_id", "product_id", "vote * sqrt(clicks) AS score"
    )


def _fallback_candidates(
    user_clicks: DataFrame, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` products by popularity, plus the `limit` products ranked after each clicked product.

    These candidates always include the user's `limit` most popular unclicked products.
    """
    sharded = popularity.selectExpr(
        "product_id", "-count AS obscurity", "pmod(product_id, 64) AS shard"
    )
    popularity_ranks = number_rows(
        sharded, [], ["obscurity", "shard"], ["product_id"]
    ).select("product_id", "number")
    candidate_ranks = skewed_join(
        user_clicks, popularity_ranks, ["product_id"]
    ).selectExpr(
        "user_id",
        f"explode(array_union(sequence(1, {limit}), sequence(number + 1, number + {limit}))) AS number",
    )
    candidates = skewed_join(candidate_ranks.distinct(), popularity_ranks, ["number"])
    return candidates.selectExpr("user_id", "product_id", "-1D - number AS score")


def recommend_products(
    actions: DataFrame, limit: int = 10, neighbours: int = 10
) -> DataFrame:
    """Rank the top `limit` unclicked products for each user, or all of them if fewer remain."""
    user_clicks = checkpoint_df(
        get_product_clicks(actions)
        .groupBy("user_id", "product_id")
        .agg(expr("count(*) AS clicks"))
    )
    popularity = user_clicks.groupBy("product_id").count()
    users = user_clicks.select("user_id").distinct()

    def get_top_unclicked(candidates: DataFrame) -> DataFrame:
        # Round so that floating-point summation order does not affect tie-breaking.
        score = expr(
            "coalesce(round(sum(if(score > 0, score, NULL)), 6), max(score)) AS score"
        )
        total_scores = candidates.groupBy("user_id", "product_id").agg(score)
        return _top_candidates(
            total_scores.join(user_clicks, ["user_id", "product_id"], "left_anti"),
            "user_id",
            limit,
        )

    popular_candidates = users.select(
        "user_id", _explode_popular_products(popularity, 2 * limit)
    )
    recommendations = checkpoint_df(
        get_top_unclicked(
            _neighbour_candidates(actions, user_clicks, popularity, neighbours).union(
                popular_candidates
            )
        )
    )
    users_below_limit = users.join(
        recommendations.filter(f"rank = {limit}"), "user_id", "left_anti"
    )
    if not users_below_limit.isEmpty():
        fallback = _fallback_candidates(
            skewed_join(user_clicks, users_below_limit, ["user_id"], "left_semi"),
            popularity,
            limit,
        )
        recommendations = get_top_unclicked(
            fallback.unionByName(recommendations.drop("rank"))
        )
    return recommendations.select("user_id", "rank", "product_id")


def product_recommendations(
    spark: SparkSession,
    source: str,
    limit: int = 10,
    neighbours: int = 10,
    learn_before: str = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Recommend new products to each user, based on the `neighbours` nearest neighbours of each clicked product."""
    train_actions = read_actions(spark, source, end_date=learn_before).filter(
        col("date") < date_literal(learn_before)
    )
    return recommend_products(train_actions, limit, neighbours)
