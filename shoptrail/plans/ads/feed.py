"""Ad feed operations: health monitoring, replay and serving store rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_millis

from shoptrail.functions.ad_lines import format_ad_lines, parse_event_time
from shoptrail.functions.nulls import filter_not_null
from shoptrail.functions.times import (
    HOUR_S,
    interval_number,
    interval_start,
    slides_per_window,
)
from shoptrail.plans.ads.counts import count_by_city, rank_ads, roll_up_cities
from shoptrail.sinks.serving import (
    ServingStore,
    build_ranking_entries,
    redis_connector,
    build_total_entries,
)
from shoptrail.sources.kafka import publish_to_topic
from shoptrail.sources.schemas import AD_CLICKS, AD_IMPRESSIONS
from shoptrail.sources.tables import read_ad_clicks, read_table
from shoptrail.sources.text import read_lines, write_lines
from shoptrail.workspace import resolve_output_folder


def ad_feed_health(
    spark: SparkSession, source: str, late_after_s: int = 60
) -> DataFrame:
    """Report invalid lines, offset gaps and ingestion delay for both ad topics, per shard and arrival hour."""
    clicks, impressions = (
        read_table(spark, source, topic).withColumn("topic", lit(topic))
        for topic in (AD_CLICKS, AD_IMPRESSIONS)
    )
    return (
        clicks.unionByName(impressions)
        .withColumn(
            "delay_ms", unix_millis("arrival_time") - unix_millis(parse_event_time())
        )
        .groupBy(
            "topic",
            "shard",
            interval_start("arrival_time", HOUR_S).alias("arrival_hour"),
        )
        .agg(
            expr("count(*) AS records"),
            expr("count_if(delay_ms IS NULL) AS invalid_lines"),
            expr("max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets"),
            expr(f"count_if(delay_ms > {late_after_s * 1000}) AS late_lines"),
            expr("max(delay_ms) AS max_delay_ms"),
        )
    )


def ad_click_trend_history(
    spark: SparkSession, source: str, span_s: int = 60, bucket_s: int = 10
) -> DataFrame:
    """Rebuild every snapshot of the streaming click trend, for reviewing past incidents or campaign peaks.

    Each snapshot counts the clicks that arrived in the `span_s` seconds before `snapshot_end`, bucketed by event time.
    """
    num_slides = slides_per_window(span_s, bucket_s)
    arrival_interval = interval_number("arrival_time", bucket_s)
    event_bucket = interval_start(parse_event_time(), bucket_s)
    records = read_table(spark, source, AD_CLICKS)
    bucket_counts = records.groupBy(
        arrival_interval.alias("arrival"), event_bucket.alias("bucket_start")
    ).count()
    return (
        filter_not_null(bucket_counts, "bucket_start")
        .selectExpr(
            "*", f"explode(sequence(arrival, arrival + {num_slides - 1})) AS shown"
        )
        .filter(col("shown") <= records.select(F.max(arrival_interval)).scalar())
        .groupBy(
            expr(f"timestamp_seconds((shown + 1) * {bucket_s}) AS snapshot_end"),
            "bucket_start",
        )
        .agg(expr("sum(count) AS click_count"))
    )


def ad_click_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish the stored valid clicks in wire format for replay, and return the lines read back from the sink.

    Writes to Kafka if `kafka_servers` is set. Otherwise, writes UTF-8 text to a new directory, `<output>/<topic>.txt`,
    which the streaming jobs can read instead of the topic. Writing to Kafka requires an explicit `topic` to prevent
    accidental replays into the live topic.
    """
    lines = format_ad_lines(read_ad_clicks(spark, source))
    if kafka_servers:
        if not topic:
            raise ValueError("name the Kafka topic to publish to")
        return publish_to_topic(lines, kafka_servers, topic)
    output_dir = resolve_output_folder(spark, output)
    write_lines(lines, output_dir, topic or AD_CLICKS)
    return read_lines(spark, output_dir, topic or AD_CLICKS)


def serving_store_rebuild(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    redis_url: str | None = None,
) -> DataFrame:
    """Rebuild the serving store's click totals and JSON rankings from the retained log, and return its contents.

    Entries are upserted: stale values are overwritten, and entries for dates no longer in the log are preserved.
    """
    city_totals = count_by_city(read_ad_clicks(spark, source))
    store = ServingStore(
        spark, resolve_output_folder(spark, output), redis_connector(redis_url)
    )
    store.put(
        build_total_entries(city_totals).unionByName(
            build_ranking_entries(rank_ads(roll_up_cities(city_totals)))
        )
    )
    return store.read()
