"""Product sales funnels, click trends and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from shoptrail.functions.actions import (
    filter_valid_dates,
    kind_counts,
    get_order_baskets,
    get_product_clicks,
)
from shoptrail.functions.times import week_of
from shoptrail.operators.cooccurrence import frequent_pairs
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.sources.schemas import PRODUCTS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import checkpoint_df


def product_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report clicks, ordered units and paid units per product, including unsold ones and those not in the catalog."""
    product_ids_expr = """
        CASE kind WHEN 'click' THEN array(click_product_id)
                  WHEN 'order' THEN order_product_ids
                  WHEN 'payment' THEN pay_product_ids END
    """
    counts = (
        read_actions(spark, source)
        .selectExpr("kind", "user_id", f"explode({product_ids_expr}) AS product_id")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *kind_counts(
                click_count="click", ordered_units="order", paid_units="payment"
            ),
            expr("count(DISTINCT if(kind = 'payment', user_id, NULL)) AS paying_users"),
        )
    )
    catalog = read_table(spark, source, PRODUCTS).selectExpr(
        "product_id", "product_name", "true AS in_catalog"
    )
    return catalog.join(counts, "product_id", "full").fillna(0).fillna(False)


def trending_products(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """Rank each week's products by week-over-week click increase. The first week has no baseline and is excluded."""
    clicks = filter_valid_dates(
        get_product_clicks(read_actions(spark, source))
    ).withColumn("week_start", week_of("date"))
    previous_week_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        clicks.groupBy("week_start", "product_id")
        .agg(expr("count(*) AS click_count"))
        .withColumn(
            "previous_count",
            coalesce(F.max("click_count").over(previous_week_window), lit(0)),
        )
        .selectExpr("*", "click_count - previous_count AS gain")
        .filter("gain > 0")
        .filter(col("week_start") > clicks.select(F.min("week_start")).scalar())
    )
    return top_per_group(gains, ["week_start"], [desc("gain"), "product_id"], limit)


def products_ordered_together(
    spark: SparkSession, source: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that are frequently ordered together, with confidence and lift, for cross-selling."""
    orders = get_order_baskets(read_actions(spark, source), "order_product_ids")
    distinct_baskets = orders.groupBy("items").agg(expr("count(*) AS weight"))
    # Checkpoint to keep the nondeterministic IDs stable when a task is recomputed.
    baskets = checkpoint_df(
        distinct_baskets.withColumn("group_id", monotonically_increasing_id())
    )
    basket_items = baskets.selectExpr(
        "group_id", "weight", "size(items) AS group_size", "items"
    )
    basket_items = basket_items.withColumn("member", explode("items")).drop("items")

    pairs = frequent_pairs(basket_items, min_baskets)
    support_counts = basket_items.groupBy("member").agg(F.sum("weight"))
    for side in ("a", "b"):
        pairs = skewed_join(pairs, support_counts.toDF(side, f"holding_{side}"), [side])
    return pairs.withColumn(
        "all_baskets", baskets.select(F.sum("weight")).scalar()
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS baskets",
        "shared / holding_a AS confidence_a",
        "shared / holding_b AS confidence_b",
        "double(shared) * all_baskets / (double(holding_a) * holding_b) AS lift",
    )
