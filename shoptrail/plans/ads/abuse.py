"""Detect click fraud that the blacklist's daily threshold misses: bursts, impossible travel and coordinated users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.functions.times import day_of
from shoptrail.operators.cooccurrence import frequent_pairs
from shoptrail.operators.graphs import add_reverse_edges, connected_components
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.timelines import SLICE_S, Timelines
from shoptrail.sources.tables import read_ad_clicks
from shoptrail.workspace import checkpoint_df, checkpoint_with_metrics


def compute_rolling_click_counts(clicks: DataFrame, span_s: int) -> DataFrame:
    """Return each user's `clicks` at time `ms`, with `load` as their click count over the trailing `span_s` seconds.

    Each click adds 1 at its timestamp and subtracts 1 after `span_s`, so a running sum gives the count in linear time.
    For hot users, each time slice is summed independently, with clicks replicated to every slice their window overlaps.
    """
    span_ms = span_s * 1000

    def compute_rolling_count(rows: DataFrame, *partition_cols: str) -> DataFrame:
        deltas_expr = f"stack(2, clicked, copies, own, clicked + {span_ms}, -copies, 0L) AS (ms, change, clicks)"
        events = rows.repartition(*partition_cols).selectExpr(
            *partition_cols, deltas_expr
        )
        counts = events.withColumn(
            "load",
            F.sum("change").over(Window.partitionBy(*partition_cols).orderBy("ms")),
        )
        return counts.filter("clicks > 0").select("user_id", "ms", "clicks", "load")

    def count_per_user(rows: DataFrame) -> DataFrame:
        return compute_rolling_count(rows.selectExpr("*", "copies AS own"), "user_id")

    def count_per_slice(rows: DataFrame) -> DataFrame:
        last_slice = f"(clicked + {span_ms - 1}) div {SLICE_S * 1000}"
        replicated = rows.selectExpr(
            "*", f"explode(sequence(slice, {last_slice})) AS reached"
        )
        return compute_rolling_count(
            replicated.selectExpr("*", "if(reached = slice, copies, 0) AS own"),
            "user_id",
            "reached",
        )

    timelines = Timelines.of(
        clicks.selectExpr("user_id", "unix_millis(ts) AS clicked"),
        "user_id",
        "clicked",
        1000,
    )
    return timelines.apply(count_per_user, count_per_slice).rows()


def ad_rapid_clickers(
    spark: SparkSession, source: str, span_s: int = 60, min_clicks: int = 20
) -> DataFrame:
    """Detect users with bursts of at least `min_clicks` clicks, across all ads, in a sliding window of `span_s`."""
    alerts = compute_rolling_click_counts(read_ad_clicks(spark, source), span_s).filter(
        f"load >= {min_clicks}"
    )
    return alerts.groupBy("user_id").agg(
        expr("max(load) AS peak_clicks"),
        expr("timestamp_millis(min(ms)) AS first_alert"),
        expr("sum(clicks) AS alert_clicks"),
    )


def click_intervals(clicks: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive clicks by a user, with the later `ts`, `gap_ms` and `changes_area`.

    Each user's clicks are ordered by time, then area, and deduplicated on those two columns.
    """
    timelines = Timelines.of(
        clicks.selectExpr("user_id", "unix_millis(ts) AS ms", "area"),
        "user_id",
        "ms",
        1000,
    )
    with_next_click = timelines.with_following(["ms", "area"], ["ms", "area"]).rows()
    return with_next_click.filter("next_1 != struct(ms, area)").selectExpr(
        "user_id",
        "timestamp_millis(next_1.ms) AS ts",
        "next_1.ms - ms AS gap_ms",
        "next_1.area != area AS changes_area",
    )


def ad_area_hoppers(
    spark: SparkSession, source: str, max_gap_s: int = 600, min_jumps: int = 3
) -> DataFrame:
    """Detect impossible travel: users whose clicks change area within `max_gap_s` at least `min_jumps` times a day."""
    jumps = click_intervals(read_ad_clicks(spark, source)).filter(
        f"changes_area AND gap_ms <= {max_gap_s * 1000}"
    )
    user_days = jumps.groupBy(day_of("ts").alias("date"), "user_id")
    return user_days.agg(
        expr("count(*) AS jumps"), expr("min(gap_ms) AS min_gap_ms")
    ).filter(f"jumps >= {min_jumps}")


def find_coincident_clicks(clicks: DataFrame) -> DataFrame:
    """Return the users of each multi-user `occasion` (same ad, city and second), with their count as `attendees`."""
    user_occasions = clicks.selectExpr(
        "struct(unix_seconds(ts), ad_id, area, city) AS occasion", "user_id"
    )
    shared_occasions = (
        user_occasions.distinct()
        .groupBy("occasion")
        .agg(expr("count(*) AS attendees"))
        .filter("attendees > 1")
    )
    shared_occasions, (row_count,) = checkpoint_with_metrics(
        shared_occasions, "count(*)"
    )
    return skewed_join(
        user_occasions, shared_occasions, ["occasion"], lookup_rows=row_count
    ).distinct()


def _group_identical_users(user_occasions: DataFrame, min_occasions: int) -> DataFrame:
    """Group users with identical sets of occasions, using the lowest user ID as the representative (`leader`).

    Group members are all linked to each other and to the same external users, so only representatives need to be
    paired. This avoids quadratic cost for a botnet of identical accounts.
    """
    users = user_occasions.groupBy("user_id").agg(
        expr("count(*) AS occasions"),
        expr(
            "struct(bit_xor(xxhash64(1, occasion)), bit_xor(xxhash64(2, occasion))) AS fingerprint"
        ),
    )
    candidates = users.filter(f"occasions >= {min_occasions}")
    groups = candidates.groupBy("fingerprint").agg(
        expr("min(user_id) AS leader"), expr("count(*) AS squad_size")
    )
    return skewed_join(candidates, groups, ["fingerprint"]).select(
        "user_id", "leader", "squad_size"
    )


def find_rings(clicks: DataFrame, min_occasions: int = 3) -> DataFrame:
    """Link users who share at least `min_occasions` occasions, and return each one's ring ID, ring size and degree."""
    user_occasions = checkpoint_df(find_coincident_clicks(clicks))
    members = checkpoint_df(_group_identical_users(user_occasions, min_occasions))
    representatives = members.filter("user_id = leader")

    memberships = skewed_join(
        user_occasions, representatives.select("user_id"), ["user_id"], "left_semi"
    ).selectExpr(
        "occasion AS group_id",
        "user_id AS member",
        "1L AS weight",
        "attendees AS group_size",
    )
    inter_group_edges = add_reverse_edges(
        frequent_pairs(memberships, min_occasions).selectExpr("a AS src", "b AS dst")
    )
    inter_group_edges = skewed_join(
        inter_group_edges,
        representatives.selectExpr("leader AS dst", "squad_size AS links"),
        ["dst"],
    )
    intra_group_edges = representatives.filter("squad_size > 1").selectExpr(
        "leader AS src", "leader AS dst", "squad_size - 1 AS links"
    )
    edges = checkpoint_df(inter_group_edges.unionByName(intra_group_edges))

    degrees = edges.groupBy(expr("src AS leader")).agg(expr("sum(links) AS links"))
    components = (
        connected_components(edges).toDF("leader", "ring_id").join(degrees, "leader")
    )
    ring_members = skewed_join(members, components, ["leader"])
    ring_sizes = ring_members.groupBy("ring_id").agg(expr("count(*) AS ring_size"))
    return skewed_join(ring_members, ring_sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "links"
    )


def click_fraud_rings(
    spark: SparkSession, source: str, min_occasions: int = 3
) -> DataFrame:
    """Detect groups of accounts that repeatedly click the same ad from the same city in the same second.

    A ring is a connected component of linked users, identified by its lowest user ID.
    """
    return find_rings(read_ad_clicks(spark, source), min_occasions)
