"""FIFO reconciliation of paid units against ordered units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.operators.timelines import SLICE_S, Timelines
from shoptrail.sources.tables import read_actions

_USER_PRODUCT_KEY = ("user_id", "product_id")


def _build_fifo_timelines(actions: DataFrame) -> Timelines:
    """Assign FIFO sequence numbers per user and product, so that matching ordered and paid units share a number.

    Each row holds the `units` ordered or paid in one second and their sequence range (`start`, `end`]. Paid units
    with no open order get no sequence number.
    """
    units = actions.filter("kind IN ('order', 'payment')").selectExpr(
        "user_id",
        "unix_seconds(action_time) AS second",
        "kind = 'order' AS is_order",
        "explode(if(kind = 'order', order_product_ids, pay_product_ids)) AS product_id",
    )
    agg_exprs = [
        expr("sum(if(is_order, copies, 0)) AS ordered"),
        expr("sum(if(is_order, 0, copies)) AS paid"),
    ]
    # The number of unmatched paid units is the running maximum of `all_paid - all_ordered`, floored at zero.
    ranges_expr = """stack(2,
        true, ordered, all_ordered - ordered, all_ordered,
        false, paid, all_paid - paid - greatest(ahead, 0), all_paid - greatest(ahead, all_paid - all_ordered, 0)
    ) AS (is_order, units, start, end)"""
    return (
        Timelines.of(units, "user_id", "second")
        .split_by("product_id")
        .apply(
            lambda df: df.groupBy(*_USER_PRODUCT_KEY, "slice", "second").agg(*agg_exprs)
        )
        .with_running_sum("second", {"all_ordered": "ordered", "all_paid": "paid"})
        .with_earlier_max("second", {"ahead": "all_paid - all_ordered"})
        .apply(
            lambda df: df.selectExpr(*_USER_PRODUCT_KEY, "second", ranges_expr).filter(
                "units > 0"
            )
        )
    )


def reconcile_payments(actions: DataFrame) -> DataFrame:
    """Match paid units to open ordered units (FIFO) per user and product, and count units by order and payment time."""
    # Scan sequence numbers in descending order to find the order and payment that contain each range's last number.
    descending_cols = {
        "position": expr("-end"),
        "slice": expr(f"floor(-end / {SLICE_S})"),
    }
    lookup_exprs = {
        "order": "if(is_order, struct(position, start, second), NULL)",
        "payment": "if(NOT is_order AND start < end, struct(position, start, second), NULL)",
    }
    timelines = _build_fifo_timelines(actions).apply(
        lambda df: df.withColumns(descending_cols)
    )
    ranges = timelines.with_earlier_max("position", lookup_exprs, inclusive=True).rows()

    # Order and payment ranges overlap from the later start to the earlier end. Only the range that ends first emits
    # the overlap.
    ends_first = (
        "if(is_order, payment IS NOT NULL, start < end AND order.position < position)"
    )
    overlaps = ranges.selectExpr(
        "*",
        f"if({ends_first}, end - greatest(order.start, payment.start), 0) AS settled",
    )
    ledger_expr = """stack(4,
        if(is_order, second, NULL), if(is_order, NULL, second), units,
        order.second, payment.second, settled,
        order.second, NULL, -settled,
        NULL, payment.second, -settled
    ) AS (ordered, paid, units)"""
    timestamp_exprs = [
        "timestamp_seconds(ordered) AS order_time",
        "timestamp_seconds(paid) AS pay_time",
    ]
    status = "CASE WHEN paid IS NULL THEN 'unpaid' WHEN ordered IS NULL THEN 'unmatched' ELSE 'settled' END AS status"
    return (
        overlaps.selectExpr(*_USER_PRODUCT_KEY, ledger_expr)
        .filter("units != 0")
        .groupBy(*_USER_PRODUCT_KEY, "ordered", "paid")
        .agg(expr("sum(units) AS units"))
        .filter("units > 0")
        .selectExpr(*_USER_PRODUCT_KEY, *timestamp_exprs, status, "units")
    )


def order_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile payments against orders, reporting settled units, unpaid units and unmatched payments."""
    return reconcile_payments(read_actions(spark, source))
