"""Market basket analysis of categories that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoptrail.functions.actions import get_order_baskets
from shoptrail.functions.lists import join_ids
from shoptrail.operators.patterns import frequent_sets
from shoptrail.sources.tables import read_actions


def frequent_category_sets(
    spark: SparkSession, source: str, min_baskets: int = 5, min_support: float = 0.003
) -> DataFrame:
    """Mine orders for frequent itemsets of two or more categories that meet `min_baskets` and `min_support`."""
    baskets = get_order_baskets(read_actions(spark, source), "order_category_ids")
    itemsets = frequent_sets(baskets, min_baskets, min_support).filter(
        "size(items) >= 2"
    )
    return itemsets.select(
        join_ids(col("items"), ",").alias("category_ids"),
        expr("bigint(size(items)) AS set_size"),
        expr("freq AS baskets"),
        "support",
    )
