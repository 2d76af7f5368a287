"""Unsupervised click fraud scoring, based on how far each user deviates from typical behaviour."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.ad_lines import EVENT_FIELDS
from shoptrail.operators.joins import flag_followed, skewed_join
from shoptrail.plans.ads.abuse import click_intervals, find_coincident_clicks
from shoptrail.plans.ads.counts import count_by_user
from shoptrail.sources.schemas import BANNED_USERS
from shoptrail.sources.tables import read_ad_clicks, read_ad_impressions, read_table
from shoptrail.workspace import checkpoint_df, checkpoint_with_metrics

RAPID_MS = 5_000
NEARBY_MS = 600_000

SIGNALS = (
    "rapid_clicks",
    "area_jumps",
    "repeat_clicks",
    "unseen_clicks",
    "in_step_clicks",
)


def count_signals(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count each user's total `clicks` and the clicks that match each of five fraud signals.

    rapid_clicks: within five seconds of the user's previous click
    area_jumps: from a different area than the previous click, within ten minutes
    repeat_clicks: all but the first click for the user's most-clicked (ad, day) pair
    unseen_clicks: on an ad that reports impressions, with no impression for this user in the previous ten minutes
    in_step_clicks: in the same second and city as another user's click on the ad
    """
    # Each signal needs a different sort order, so checkpoint the clicks to parse them only once.
    clicks = checkpoint_df(clicks.select("date", *EVENT_FIELDS))
    volume = count_by_user(clicks).groupBy("user_id")
    volume = volume.agg(
        expr("sum(click_count) AS clicks"),
        expr("max(click_count) - 1 AS repeat_clicks"),
    )
    timing = click_intervals(clicks).selectExpr(
        "user_id",
        f"int(gap_ms <= {RAPID_MS}) AS rapid_clicks",
        f"int(changes_area AND gap_ms <= {NEARBY_MS}) AS area_jumps",
    )
    tracked_ad_clicks = skewed_join(
        clicks, impressions.select("ad_id").distinct(), ["ad_id"], "left_semi"
    )
    # Negate the timestamp so that `followed` flags clicks with a preceding impression.
    flagged = flag_followed(
        tracked_ad_clicks,
        impressions,
        ["user_id", "ad_id"],
        "-unix_millis(ts)",
        NEARBY_MS,
    )
    unmatched = flagged.filter("NOT followed").selectExpr(
        "user_id", "1 AS unseen_clicks"
    )
    coincident = find_coincident_clicks(clicks).selectExpr(
        "user_id", "1 AS in_step_clicks"
    )

    signals = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [volume, timing, unmatched, coincident],
    )
    return signals.groupBy("user_id").agg(
        *[expr(f"coalesce(sum({c}), 0) AS {c}") for c in ("clicks", *SIGNALS)]
    )


def score_signals(signals: DataFrame) -> DataFrame:
    """Add each user's `score` and its top contributor, `main_signal`, which is null if no signal exceeds its baseline.

    A signal's baseline rate is its mean over users, so that one high-volume user cannot dominate it. Any excess is
    measured by its Poisson deviance. The score is the square root of the summed deviances, comparable to a z-score.
    """
    signals, baseline_rates = checkpoint_with_metrics(
        signals, *[f"coalesce(avg({name} / clicks), 0)" for name in SIGNALS]
    )
    deviances = []
    for name, rate in zip(SIGNALS, baseline_rates):
        expected = f"(clicks * {rate!r}D)"
        deviance = f"if({name} > {expected}, 2 * ({name} * ln({name} / {expected}) - {name} + {expected}), 0)"
        deviances.append(
            f"struct(greatest({deviance}, 0) AS deviance, '{name}' AS signal)"
        )
    return signals.selectExpr(
        "*", f"array({', '.join(deviances)}) AS parts"
    ).selectExpr(
        *signals.columns,
        "sqrt(aggregate(parts, 0D, (total, part) -> total + part.deviance)) AS score",
        "if(array_max(parts).deviance > 0, array_max(parts).signal, NULL) AS main_signal",
    )


def ad_fraud_scores(
    spark: SparkSession, source: str, ban_score: float = 6.0
) -> DataFrame:
    """Score users on anomalies in their click timing, locations and ads, to propose bans that fixed rules miss."""
    scores = score_signals(
        count_signals(read_ad_clicks(spark, source), read_ad_impressions(spark, source))
    )
    banned = read_table(spark, source, BANNED_USERS).selectExpr(
        "user_id", "true AS banned"
    )
    flagged = scores.join(banned, "user_id", "left").fillna(False)
    return flagged.selectExpr(
        "*", f"score >= {ban_score} AND NOT banned AS propose_ban"
    )
