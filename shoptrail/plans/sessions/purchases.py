"""Session purchase funnel from click to order to payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from shoptrail.functions.actions import filter_valid_session_actions
from shoptrail.functions.times import day_of, interval_number
from shoptrail.operators.timelines import SLICE_S
from shoptrail.sources.tables import read_actions


def compute_session_funnel(actions: DataFrame) -> DataFrame:
    """Flag whether each session clicked, ordered at or after a click, and paid at or after such an order.

    Each time slice of a session yields two candidates: its first order, which qualifies if the session has clicked by
    then, and its first order at or after the slice's own first click, which always qualifies. The session's earliest
    qualifying order is always one of these candidates.
    """
    order_times = "collect_set(if(kind = 'order', action_time, NULL))"
    first_click = "min(if(kind = 'click', action_time, NULL))"
    slices = (
        filter_valid_session_actions(actions)
        .groupBy("session_id", interval_number("action_time", SLICE_S))
        .agg(
            expr("min(action_time) AS start_time"),
            expr(f"{first_click} AS first_click"),
            expr(f"array_min({order_times}) AS first_order"),
            expr(
                f"array_min(filter({order_times}, placed -> placed >= {first_click})) AS order_after_click"
            ),
            expr("max(if(kind = 'payment', action_time, NULL)) AS last_payment"),
        )
    )
    has_clicked = "first_order >= min(first_click) OVER (PARTITION BY session_id)"
    return (
        slices.selectExpr(
            "*", f"if({has_clicked}, first_order, order_after_click) AS counted_order"
        )
        .groupBy("session_id")
        .agg(
            expr("min(start_time) AS start_time"),
            expr("count(first_click) > 0 AS clicked"),
            expr("count(counted_order) > 0 AS ordered"),
            expr("coalesce(max(last_payment) >= min(counted_order), false) AS paid"),
        )
    )


def purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report click, order and payment funnel counts and the conversion rate by session start date."""
    sessions = compute_session_funnel(read_actions(spark, source))
    daily_counts = sessions.groupBy(day_of("start_time").alias("start_day")).agg(
        expr("count(*) AS sessions"),
        *[count_if(stage).alias(stage) for stage in ("clicked", "ordered", "paid")],
    )
    return daily_counts.selectExpr("*", "paid / sessions AS conversion")
