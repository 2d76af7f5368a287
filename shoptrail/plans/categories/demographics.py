"""Category preferences by gender and age band."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from shoptrail.functions.actions import get_category_clicks
from shoptrail.functions.users import assign_demographic_groups
from shoptrail.operators.ranking import top_per_group
from shoptrail.sources.schemas import USERS
from shoptrail.sources.tables import read_actions, read_table


def demographic_top_categories(
    spark: SparkSession, source: str, limit: int = 5
) -> DataFrame:
    """Return the most clicked categories per gender and age band among registered users.

    `share` is the category's fraction of the group's clicks, and `lift` is the ratio of `share` to its overall share.
    """
    user_clicks = (
        get_category_clicks(read_actions(spark, source))
        .groupBy("user_id", "category_id")
        .count()
    )
    counts = (
        user_clicks.join(
            assign_demographic_groups(read_table(spark, source, USERS)), "user_id"
        )
        .groupBy("gender", "age_band", "category_id")
        .agg(expr("sum(count) AS click_count"))
    )
    total_clicks = F.sum("click_count")
    shares = counts.withColumns(
        {
            "overall_share": total_clicks.over(Window.partitionBy("category_id"))
            / counts.select(total_clicks).scalar(),
            "share": col("click_count")
            / total_clicks.over(Window.partitionBy("gender", "age_band")),
        }
    )
    top_categories = top_per_group(
        shares, ["gender", "age_band"], [desc("click_count"), "category_id"], limit
    )
    return top_categories.selectExpr(
        *counts.columns, "rank", "share", "share / overall_share AS lift"
    )
