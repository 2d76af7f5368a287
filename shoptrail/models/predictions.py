"""User behaviour prediction jobs. Each trains on data before a cut-off and returns predictions for the period after it
alongside the actual outcomes, so accuracy can be evaluated directly from the output. Training runs until convergence,
and warns if it reaches `max_iterations` first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    expr,
    lit,
    ln,
    unix_seconds,
)

from shoptrail.defaults import CHECKOUT_FLOW, TRAIN_CUTOFF_DATE
from shoptrail.functions.actions import filter_valid_dates
from shoptrail.functions.times import date_literal, plus_seconds, start_of_day
from shoptrail.functions.users import assign_demographic_groups
from shoptrail.models.classifier import MAX_ITERATIONS, predict_probability
from shoptrail.operators.joins import flag_followed, skewed_join
from shoptrail.operators.timelines import Timelines
from shoptrail.sources.schemas import USERS
from shoptrail.sources.tables import (
    read_actions,
    read_ad_clicks,
    read_ad_impressions,
    read_table,
)
from shoptrail.workspace import checkpoint_df

OPENING_WINDOW_S = 60
RETURN_DAYS = 14
CLICK_WINDOW_S = 600

# Counts are treated as categorical, because the fifth click in a minute is less informative than the second.
_OPENING_FEATURES = {
    "steps": "string(least(sum(copies), 4))",
    "clicks": "string(least(sum(if(kind = 'click', copies, 0)), 3))",
    "searched": "bool_or(kind = 'search')",
    "entry_page": "string(min(struct(second, page_id)).page_id)",
    "latest_page": "string(max(struct(second, page_id)).page_id)",
    "checkout_stage": f"string(max(array_position(array{CHECKOUT_FLOW}, page_id)))",
    "active_share": f"(max(second) - min(second)) / {OPENING_WINDOW_S}",
}


def _with_demographics(spark: SparkSession, source: str, df: DataFrame) -> DataFrame:
    users = assign_demographic_groups(read_table(spark, source, USERS))
    demographics = users.selectExpr("user_id", "gender", "string(age_band) AS age_band")
    return skewed_join(df, demographics, ["user_id"], "left", users.count())


def build_session_opening_features(actions: DataFrame) -> DataFrame:
    """Build first-minute features, plus `start` and `first_order`, for each session with no order in that minute."""
    events = actions.selectExpr(
        "session_id",
        "user_id",
        "unix_seconds(action_time) AS second",
        "page_id",
        "kind",
    )
    time_exprs = {"start": "second", "first_order": "if(kind = 'order', second, NULL)"}
    enriched = (
        Timelines.of(events, "session_id", "second").with_group_min(time_exprs).rows()
    )
    opening_events = enriched.filter(
        f"second < start + {OPENING_WINDOW_S} AND (first_order < start + {OPENING_WINDOW_S}) IS NOT TRUE"
    )
    features = [
        expr(f"{aggregate} AS {name}") for name, aggregate in _OPENING_FEATURES.items()
    ]
    return opening_events.groupBy("session_id", *time_exprs).agg(
        expr("min(user_id) AS user_id"), *features
    )


def session_order_model(
    spark: SparkSession,
    source: str,
    learn_before: str = TRAIN_CUTOFF_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict from a session's first minute whether it will place an order, for sessions from the cut-off onwards."""
    cutoff = unix_seconds(start_of_day(date_literal(learn_before)))
    sessions = checkpoint_df(
        _with_demographics(
            spark, source, build_session_opening_features(read_actions(spark, source))
        )
    )
    train_df = sessions.filter(col("start") + OPENING_WINDOW_S <= cutoff)
    train_df = train_df.withColumn(
        "ordered", coalesce(col("first_order") < cutoff, lit(False))
    )
    scoring_df = sessions.filter(col("start") >= cutoff).selectExpr(
        "*", "first_order IS NOT NULL AS ordered"
    )
    scored = predict_probability(
        train_df,
        scoring_df,
        [*_OPENING_FEATURES, "age_band"],
        "ordered",
        max_iterations,
    )
    return scored.select("session_id", "ordered", "probability")


def build_user_history_features(user_days: DataFrame, as_of: Column) -> DataFrame:
    """Build per-user features from activity before `as_of`, and a `returned` label for the two weeks starting then.

    Frequency is normalised by the number of days observed, so that histories of different lengths are comparable.
    """
    activity = user_days.withColumn("age", datediff(as_of, "date"))
    users = activity.groupBy("user_id").agg(
        expr("count_if(age > 0) AS history_days"),
        expr("ln(min(if(age > 0, age, NULL))) AS absence"),
        expr(f"bool_or(age <= 0 AND age > -{RETURN_DAYS}) AS returned"),
    )
    frequency = ln(
        col("history_days") * RETURN_DAYS / activity.select(F.max("age")).scalar()
    )
    return users.filter("history_days > 0").withColumn("frequency", frequency)


def user_return_model(
    spark: SparkSession,
    source: str,
    learn_before: str = TRAIN_CUTOFF_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict which users will return within two weeks of the cut-off, so retention offers can target the rest.

    The model is trained on a snapshot from two weeks before the cut-off, for which the labels are already known.
    """
    cutoff = date_literal(learn_before)
    user_days = checkpoint_df(
        filter_valid_dates(read_actions(spark, source))
        .select("user_id", "date")
        .distinct()
    )
    registered = read_table(spark, source, USERS).selectExpr(
        "user_id", "true AS registered"
    )
    train_df, scoring_df = (
        build_user_history_features(user_days, as_of).join(
            registered, "user_id", "left"
        )
        for as_of in (date_sub(cutoff, RETURN_DAYS), cutoff)
    )
    scored = predict_probability(
        train_df,
        scoring_df,
        ["frequency", "absence", "registered"],
        "returned",
        max_iterations,
    )
    return scored.select("user_id", "history_days", "returned", "probability")


def ad_click_model(
    spark: SparkSession,
    source: str,
    learn_before: str = "2019-06-29",
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of a click within ten minutes, for each ad impression from the cut-off onwards."""
    cutoff = start_of_day(date_literal(learn_before))
    impressions = read_ad_impressions(spark, source)
    clicks = read_ad_clicks(spark, source)
    labelled = flag_followed(
        impressions,
        clicks,
        ["user_id", "ad_id"],
        "unix_millis(ts)",
        CLICK_WINDOW_S * 1000,
    )
    examples = checkpoint_df(
        _with_demographics(spark, source, labelled).selectExpr(
            "shard",
            "log_offset",
            "ts",
            "followed AS clicked",
            "string(ad_id) AS ad",
            "concat_ws(':', ad_id, gender) AS ad_for_gender",
            "age_band",
        )
    )
    # Exclude impressions whose click window is still open at the cut-off, as their labels are not yet known.
    train_df = examples.filter(plus_seconds("ts", CLICK_WINDOW_S) < cutoff)
    scoring_df = examples.filter(col("ts") >= cutoff)
    scored = predict_probability(
        train_df,
        scoring_df,
        ["ad", "ad_for_gender", "age_band"],
        "clicked",
        max_iterations,
    )
    return scored.select("shard", "log_offset", "clicked", "probability")
