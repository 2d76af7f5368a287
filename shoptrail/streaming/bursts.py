"""Streaming detection of ad click bursts: per-user click runs and hourly spikes per ad."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from shoptrail.functions.times import DAY_S, interval_number
from shoptrail.operators.timelines import number_runs
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.schemas import AD_CLICKS
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from shoptrail.streaming.state import count_hourly_clicks
from shoptrail.workspace import cached

CLICK_RUNS = TableSpec(
    "click_runs",
    "user_id bigint, run_start timestamp, run_end timestamp, click_count bigint, ads array<bigint>",
    ("run_end", "user_id"),
)
HOURLY_CLICKS = TableSpec(
    "hourly_clicks",
    "ad_id bigint, hour_start timestamp, click_count bigint",
    ("hour_start", "ad_id"),
)
SPIKE_ALERTS = TableSpec(
    "spike_alerts",
    f"{HOURLY_CLICKS.columns}, previous_clicks bigint",
    HOURLY_CLICKS.key,
)


def _get_min_epoch_seconds(df: DataFrame, time_col: str) -> int | None:
    return df.select(unix_seconds(F.min(time_col))).collect()[0][0]


def _read_since(
    table: KeyedTable, start_epoch_s: int, among: DataFrame | None = None
) -> DataFrame:
    """Read rows whose first key column is at or after `start_epoch_s`, pruning earlier day partitions."""
    days = {day for day in table.days() if day >= start_epoch_s // DAY_S}
    return table.read(among, days).filter(
        col(table.spec.key[0]) >= timestamp_seconds(lit(start_epoch_s))
    )


def build_partial_runs(clicks: DataFrame, max_pause_s: int) -> DataFrame:
    """Pre-aggregate each user's clicks into time buckets short enough that no bucket spans two runs."""
    partial_runs = clicks.groupBy(
        "user_id", interval_number("ts", max_pause_s).alias("piece")
    ).agg(
        expr("min(ts) AS run_start"),
        expr("max(ts) AS run_end"),
        expr("count(*) AS click_count"),
        expr("collect_set(ad_id) AS ads"),
    )
    return partial_runs.drop("piece")


def merge_runs(partial_runs: DataFrame, max_pause_s: int) -> DataFrame:
    """Merge each user's partial or complete runs that are at most `max_pause_s` apart."""
    grouped_runs = number_runs(
        partial_runs, "user_id", "run_start", "run_end", max_pause_s
    ).groupBy("user_id", "run_no")
    return grouped_runs.agg(
        expr("min(run_start) AS run_start"),
        expr("max(run_end) AS run_end"),
        expr("sum(click_count) AS click_count"),
        expr("array_distinct(flatten(collect_list(ads))) AS ads"),
    ).drop("run_no")


def ad_click_runs(
    spark: SparkSession,
    source: str,
    max_pause_s: int = 300,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each user's streamed ad clicks into runs, split at gaps longer than `max_pause_s`.

    Spark's session windows would have to drop late clicks or rewrite all runs on every batch. Instead, each batch is
    merged with the stored runs it could extend, so a late click can still merge two existing runs.
    """
    with StreamRun(spark, source, "ad_click_runs", options) as run:
        runs_table = run.table(CLICK_RUNS)

        def upsert_runs(clicks: DataFrame, commit_id: str) -> None:
            with cached(build_partial_runs(clicks, max_pause_s)) as partial_runs:
                if (
                    min_start_s := _get_min_epoch_seconds(partial_runs, "run_start")
                ) is not None:
                    stored_runs = _read_since(
                        runs_table,
                        min_start_s - max_pause_s,
                        among=partial_runs.select("user_id"),
                    )
                    runs_table.upsert(
                        merge_runs(stored_runs.unionByName(partial_runs), max_pause_s),
                        stored_runs,
                        commit_id,
                    )

        run.on_batch(
            "runs",
            run.ad_events(AD_CLICKS).select("user_id", "ts", "ad_id"),
            upsert_runs,
        )
    return runs_table.read().selectExpr(
        "user_id",
        "run_start",
        "run_end",
        "click_count",
        "bigint(size(ads)) AS ad_count",
    )


def find_spikes(hourly_counts: DataFrame, min_clicks: int, factor: int) -> DataFrame:
    """Return hours with at least `min_clicks` and at least `factor` times the ad's hourly mean over the prior 24 hours."""
    trailing_window = (
        Window.partitionBy("ad_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-DAY_S, -1)
    )
    with_baseline = hourly_counts.withColumn(
        "previous_clicks", coalesce(F.sum("click_count").over(trailing_window), lit(0))
    )
    return with_baseline.filter(
        f"click_count >= {min_clicks} AND 24 * click_count >= {factor} * previous_clicks"
    )


def ad_hourly_spikes(
    spark: SparkSession,
    source: str,
    min_clicks: int = 20,
    factor: int = 5,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Raise live alerts when an ad's hourly click count spikes above its trailing 24-hour baseline.

    The log's first 24 hours lack a full baseline and raise no alerts. Each batch re-evaluates all hours from the
    earliest one it updated, retracting alerts that late clicks invalidate.
    """
    with StreamRun(spark, source, "ad_hourly_spikes", options) as run:
        hourly_table = run.table(HOURLY_CLICKS)
        alerts_table = run.table(SPIKE_ALERTS)

        def update_alerts(updates: DataFrame, _: str) -> None:
            if (start_s := _get_min_epoch_seconds(updates, "hour_start")) is None:
                return
            hourly_table.upsert(updates)
            start_s = max(
                start_s,
                _get_min_epoch_seconds(
                    hourly_table.read(days=[min(hourly_table.days())]), "hour_start"
                )
                + DAY_S,
            )
            spikes = find_spikes(
                _read_since(hourly_table, start_s - DAY_S), min_clicks, factor
            )
            alerts_table.upsert(
                spikes.filter(unix_seconds("hour_start") >= start_s),
                replacing=_read_since(alerts_table, start_s),
            )

        counts = count_hourly_clicks(
            run.ad_events(AD_CLICKS), "ts", "ad_id", options.max_delay_s
        )
        run.on_cached_batch("alerts", counts, update_alerts)
    return alerts_table.read()
