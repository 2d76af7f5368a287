"""Streaming as-of joins that match each event to a nearby event of another type, regardless of arrival order.

A stream-stream join would emit every pair within the time tolerance, and without a watermark could never emit
unmatched events. Instead, both sides are stored in tables by join key and short time bucket. Each batch looks up only
the buckets around its own events, and writes only events that are new or have a closer match.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, desc, explode, expr, greatest, least

from shoptrail.functions.actions import filter_valid_times
from shoptrail.functions.times import interval_start, plus_seconds
from shoptrail.operators.joins import split_join
from shoptrail.operators.skew import count_copies, repartition_by_size
from shoptrail.session import run_concurrently
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sources.schemas import AD_CLICKS, AD_IMPRESSIONS
from shoptrail.streaming.runtime import BatchHandler, StreamOptions, StreamRun
from shoptrail.workspace import cached

UNPAID_ORDERS = TableSpec(
    "unpaid_orders",
    "user_id bigint, order_time timestamp, product_id bigint, units bigint",
    ("order_time", "user_id", "product_id"),
)


class AsOfMatcher:
    """Incremental as-of join on the `key` ID columns and event time `ts`.

    The `seeks` flag separates left-side events (seekers) from right-side events (offers). Each left event matches the
    nearest right event at the same time or up to `tolerance_s` earlier, or later if `ahead` is set. For each key and
    timestamp, the `seekers` table stores the event count (`copies`) and the matched timestamp (`match`), or null.
    """

    def __init__(
        self,
        run: StreamRun,
        key: tuple[str, ...],
        tolerance_s: int,
        ahead: bool = False,
    ):
        self.run = run
        self.key = key
        self.reach_s = tolerance_s
        self.ahead = ahead
        self._place = ("stretch", *key)
        schema = ", ".join(
            ["stretch timestamp", *(f"{name} bigint" for name in key), "ts timestamp"]
        )
        primary_key = (*self._place, "ts")
        self.seekers = run.table(
            TableSpec(
                "seekers", f"{schema}, copies bigint, match timestamp", primary_key
            )
        )
        self._offers = run.table(TableSpec("offers", schema, primary_key))

    def start(self, events: DataFrame, on_changes: BatchHandler | None = None) -> None:
        """Start matching a stream, passing each batch's new or updated `seekers` rows to `on_changes`."""

        def match_batch(batch: DataFrame, commit_id: str) -> None:
            with ExitStack() as stack:
                # Counting duplicates takes several passes, so cache the parsed batch and unpersist it before matching.
                with cached(batch.drop("stretch")) as parsed:
                    event_counts = stack.enter_context(cached(count_copies(parsed)))
                    distinct_count = event_counts.count()
                distinct_events = event_counts.select(
                    self._stretch("ts"), "*"
                ).withColumnRenamed("copies", "added")
                updates = stack.enter_context(
                    cached(self._changes(distinct_events, distinct_count, commit_id))
                )
                run_concurrently(
                    self.run.spark,
                    lambda: self.seekers.upsert(updates, commit_id=commit_id),
                    lambda: self._offers.upsert(
                        distinct_events.filter("NOT seeks"), commit_id=commit_id
                    ),
                    lambda: on_changes and on_changes(updates, commit_id),
                )

        self.run.on_batch(
            "matches",
            events.select(self._stretch("ts"), *self.key, "ts", "seeks"),
            match_batch,
        )

    def _stretch(self, time_col: Column | str) -> Column:
        return interval_start(time_col, max(self.reach_s, 1)).alias("stretch")

    def _reaching(self, events: DataFrame, forward: bool) -> DataFrame:
        """Replicate each event into its own time bucket and the adjacent bucket within its tolerance."""
        adjacent_bucket = self._stretch(
            plus_seconds("ts", self.reach_s if forward else -self.reach_s)
        )
        return events.select(
            explode(array("stretch", adjacent_bucket)).alias("stretch"), *self.key, "ts"
        )

    def _changes(
        self, events: DataFrame, event_count: int, commit_id: str
    ) -> DataFrame:
        new_left = events.filter("seeks")
        new_right = events.filter("NOT seeks").select(*self._place, "ts")
        right_lookup_keys = self._reaching(new_left, self.ahead).select(*self._place)
        rematch_keys = self._reaching(new_right, not self.ahead).select(*self._place)
        left_lookup_keys = rematch_keys.union(new_left.select(*self._place))
        right_events = self._reaching(
            self._offers.read(among=right_lookup_keys).unionByName(new_right),
            not self.ahead,
        )
        combined_events = (
            self.seekers.read(among=left_lookup_keys, before=commit_id)
            .unionByName(new_left, allowMissingColumns=True)
            .unionByName(
                right_events.selectExpr("*", "ts AS offer"), allowMissingColumns=True
            )
        )
        nearest_agg, pick_closer, sort_order = (
            (F.min, least, desc("ts")) if self.ahead else (F.max, greatest, asc("ts"))
        )
        # Right events are replicated into two buckets, which can double the row count. The window frame includes rows
        # with equal timestamps, so only left events need grouping, to merge each stored row with its new duplicates.
        candidate_matches = (
            repartition_by_size(combined_events, self._place, 2 * event_count)
            .withColumn(
                "offer",
                nearest_agg("offer").over(
                    Window.partitionBy(*self._place).orderBy(sort_order)
                ),
            )
            .filter("added > 0 OR copies > 0")
            .groupBy(*self._place, "ts")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("copies", "added", "match", "offer")
                ]
            )
        )
        match_in_tolerance = expr(
            f"if(abs(unix_millis(ts) - unix_millis(offer)) <= {self.reach_s * 1000}, offer, NULL)"
        )
        return (
            candidate_matches.withColumn(
                "best", pick_closer("match", match_in_tolerance)
            )
            .filter("added > 0 OR (copies > 0 AND best IS DISTINCT FROM match)")
            .selectExpr(
                *self._place,
                "ts",
                "coalesce(copies, 0) + coalesce(added, 0) AS copies",
                "best AS match",
            )
        )


def ad_impression_match(
    spark: SparkSession,
    source: str,
    click_within_s: int = 600,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Match each click to the latest preceding impression for the same user and ad, exposing clicks without one."""
    with StreamRun(spark, source, "ad_impression_match", options) as run:
        matcher = AsOfMatcher(run, ("user_id", "ad_id"), click_within_s)
        clicks = run.ad_events(AD_CLICKS)
        impressions = run.ad_events(AD_IMPRESSIONS)
        matcher.start(
            clicks.selectExpr("*", "true AS seeks").union(
                impressions.selectExpr("*", "false")
            )
        )
        read_clicks = run.append_files(
            "clicks", clicks.select("shard", "log_offset", *matcher.key, "ts")
        )
    return split_join(
        read_clicks(), matcher.seekers.read(), [*matcher.key, "ts"]
    ).selectExpr(
        "shard",
        "log_offset",
        *matcher.key,
        "ts AS click_time",
        "match AS impression_time",
        "unix_millis(ts) - unix_millis(match) AS delay_ms",
    )


def unpaid_order_alerts(
    spark: SparkSession,
    source: str,
    pay_within_s: int = 1800,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Alert on ordered products that the user does not pay for within `pay_within_s` (30 minutes by default).

    An alert remains in the table until a payment made within the deadline clears it, however late that event arrives.
    """
    with StreamRun(spark, source, "unpaid_order_alerts", options) as run:
        alerts_table = run.table(UNPAID_ORDERS)

        def update_alerts(updates: DataFrame, commit_id: str) -> None:
            orders = updates.selectExpr("*", "ts AS order_time", "copies AS units")
            alerts_table.upsert(
                orders.filter("match IS NULL"),
                orders.filter("match IS NOT NULL"),
                commit_id,
            )

        product_events = filter_valid_times(
            run.actions().filter("kind IN ('order', 'payment')")
        ).selectExpr(
            "user_id",
            "action_time AS ts",
            "kind = 'order' AS seeks",
            "explode(if(kind = 'order', order_product_ids, pay_product_ids)) AS product_id",
        )
        AsOfMatcher(run, ("user_id", "product_id"), pay_within_s, ahead=True).start(
            product_events, update_alerts
        )
    return alerts_table.read()
