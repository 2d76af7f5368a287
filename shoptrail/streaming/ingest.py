"""Ingestion jobs that parse and deduplicate the raw click topic into click tables."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.ad_lines import EVENT_FIELDS
from shoptrail.sources.schemas import AD_CLICKS
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from shoptrail.streaming.state import with_state_watermark

DISTINCT_CLICK_SCHEMA = (
    "ts timestamp, area string, city string, user_id bigint, ad_id bigint"
)


def parse_ad_clicks(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Parse the raw click topic into a typed table partitioned by date, routing invalid lines to a rejects table.

    Returns every record with its `status`: 'ok' along with the parsed fields, or the rejection reason.
    """
    with StreamRun(spark, source, "parse_ad_clicks", options) as run:
        read_clicks = run.append_files("clicks", run.ad_events(AD_CLICKS), "date")
        read_rejects = run.set_aside_invalid(AD_CLICKS)
    valid_clicks = read_clicks().selectExpr(
        "shard", "log_offset", "'ok' AS status", *EVENT_FIELDS
    )
    return valid_clicks.unionByName(
        read_rejects().select("shard", "log_offset", "status"), allowMissingColumns=True
    )


def ad_click_dedup(
    spark: SparkSession, source: str, options: StreamOptions = StreamOptions()
) -> DataFrame:
    """Deduplicate the click stream, emitting each click once regardless of how far apart its duplicates arrive."""
    with StreamRun(spark, source, "ad_click_dedup", options) as run:
        table = run.event_log("distinct_clicks", DISTINCT_CLICK_SCHEMA, "ts")
        clicks = with_state_watermark(
            run.ad_events(AD_CLICKS).select(*EVENT_FIELDS), "ts", 1, options.max_delay_s
        )
        run.on_cached_batch("distinct_clicks", clicks.dropDuplicates(), table.append)
    return table.read().drop("day")
