"""Session-level metrics, distributions and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from shoptrail.defaults import DURATION_EDGES, STEP_EDGES
from shoptrail.functions.actions import (
    filter_valid_dates,
    filter_valid_session_actions,
    kind_counts,
)
from shoptrail.functions.times import HOUR_S, interval_number, interval_start
from shoptrail.operators.distributions import session_shares
from shoptrail.operators.sampling import stratified_sample
from shoptrail.operators.timelines import number_runs
from shoptrail.sources.tables import read_actions


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return one row per session, using its minimum `user_id`. Time columns are null if it has no valid timestamp."""
    return (
        actions.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            expr("min(user_id) AS user_id"),
            expr("min(action_time) AS start_time"),
            expr("max(action_time) AS end_time"),
            expr(
                "unix_seconds(max(action_time)) - unix_seconds(min(action_time)) AS duration_s"
            ),
            expr("count(*) AS steps"),
            *kind_counts(
                searches="search", clicks="click", orders="order", payments="payment"
            ),
        )
    )


def sample_by_hour(
    sessions: DataFrame,
    percent: int,
    seed: int,
    by: Sequence[str] = (),
    shortlist: bool = False,
) -> DataFrame:
    """Sample `percent` of sessions, stratified by the `by` columns and start hour, rounding up in each stratum."""
    session_starts = sessions.filter("start_time IS NOT NULL").select(
        *by, interval_start("start_time", HOUR_S).alias("start_hour"), "session_id"
    )
    sample = stratified_sample(
        session_starts, [*by, "start_hour"], "session_id", percent, seed, shortlist
    )
    return sample.selectExpr(
        *by, "start_hour", "slot", "stratum_size AS hour_sessions", "session_id"
    )


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each session: user, start and end time, duration and action counts by type."""
    return summarize_sessions(read_actions(spark, source))


def session_step_distribution(
    spark: SparkSession, source: str, edges: Sequence[int] = STEP_EDGES
) -> DataFrame:
    """Return the share of sessions per step-count bucket, including empty ones. `edges` are lower bounds."""
    return session_summary(spark, source).select(inline(session_shares("steps", edges)))


def session_duration_distribution(
    spark: SparkSession, source: str, edges: Sequence[int] = DURATION_EDGES
) -> DataFrame:
    """Return the share of sessions per duration bucket, including empty ones. `edges` are lower bounds in seconds."""
    return session_summary(spark, source).select(
        inline(session_shares("duration_s", edges))
    )


def sample_sessions(
    spark: SparkSession, source: str, percent: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample sessions in proportion to each hour's traffic. The result is deterministic for a given seed."""
    return sample_by_hour(session_summary(spark, source), percent, seed)


def split_idle_sessions(
    spark: SparkSession, source: str, max_pause_s: int = 1800
) -> DataFrame:
    """Split sessions into numbered visits by inactivity timeout, so that stale session IDs do not distort metrics."""
    actions = filter_valid_session_actions(read_actions(spark, source))
    intervals = actions.groupBy(
        "session_id", interval_number("action_time", max_pause_s)
    ).agg(
        expr("min(action_time) AS start_time"),
        expr("max(action_time) AS end_time"),
        expr("count(*) AS steps"),
    )
    sessionized = number_runs(
        intervals, "session_id", "start_time", "end_time", max_pause_s
    )
    return sessionized.groupBy("session_id", expr("run_no AS visit_no")).agg(
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr("sum(steps) AS steps"),
    )


def daily_action_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count daily actions by type, with exact distinct session and user counts."""
    kinds = {
        "clicks": "click",
        "orders": "order",
        "payments": "payment",
        "searches": "search",
        "plain_views": "view",
    }
    # Pre-aggregate by session, because two distinct counts make Spark expand each input row into three.
    session_counts = (
        filter_valid_dates(read_actions(spark, source))
        .groupBy("date", "session_id", "user_id")
        .agg(expr("count(*) AS actions"), *kind_counts(**kinds))
    )
    return session_counts.groupBy("date").agg(
        *[expr(f"sum({name}) AS {name}") for name in ("actions", *kinds)],
        expr("count(DISTINCT session_id) AS sessions"),
        expr("count(DISTINCT user_id) AS users"),
    )
