"""Interest segments: k-means clustering on each user's share of clicks per category."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from shoptrail.functions.actions import get_category_clicks
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.ranking import rank_all
from shoptrail.session import get_shuffle_partitions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import checkpoint_df, materialize_as_parquet

# K-means converges when no centroid moves further than this distance, measured in click shares.
TOLERANCE = 0.001


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse MLlib vector from two arrays. Parsing JSON is the only way to do so without leaving the JVM."""
    vector_struct = f"named_struct('vector', struct(0 AS type, {size} AS size, {indices} AS indices, {values} AS values))"
    return from_json(
        expr(f"to_json({vector_struct})"), StructType().add("vector", VectorUDT())
    )["vector"]


def user_segments(
    spark: SparkSession,
    source: str,
    segments: int = 8,
    min_clicks: int = 10,
    seed: int = 0,
    max_iterations: int = 1000,
) -> DataFrame:
    """Cluster users with at least `min_clicks` clicks into interest segments by the categories they click.

    Runs until the centroids converge, and warns if `max_iterations` is reached first.
    """
    click_counts = materialize_as_parquet(
        get_category_clicks(read_actions(spark, source))
        .groupBy("user_id", "category_id")
        .count()
    )
    categories = rank_all(
        click_counts.select("category_id").distinct(), ["category_id"]
    )
    num_categories = categories.count()
    users = (
        skewed_join(
            click_counts, categories, ["category_id"], lookup_rows=num_categories
        )
        .groupBy("user_id")
        .agg(
            expr("sum(count) AS clicks"),
            expr("sort_array(collect_list((rank - 1 AS index, count))) AS counts"),
        )
        .filter(f"clicks >= {min_clicks}")
    )
    click_shares = _sparse_vector(
        num_categories,
        "counts.index",
        "transform(counts.count, count -> count / clicks)",
    )
    # Initial centroids are sampled by row position, so reproducible segments need deterministic partitioning and order.
    sorted_users = users.repartition(
        get_shuffle_partitions(spark), "user_id"
    ).sortWithinPartitions("user_id")
    user_features = checkpoint_df(
        sorted_users.select("user_id", "clicks", click_shares.alias("features"))
    )
    if user_features.isEmpty():
        return user_features.selectExpr("user_id", "clicks", "0L AS segment")

    model = KMeans(k=segments, seed=seed, maxIter=max_iterations, tol=TOLERANCE).fit(
        user_features
    )
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"the segments had not converged after {max_iterations} iterations",
            stacklevel=2,
        )
    return model.transform(user_features).selectExpr(
        "user_id", "clicks", "bigint(prediction) AS segment"
    )
