"""Kafka I/O for the ad topics. Requires Spark's `spark-sql-kafka-0-10` connector on the classpath."""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Start reading back this many seconds before the publish time to allow for clock skew on executors or brokers.
CLOCK_MARGIN_S = 3600


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Map Kafka records to the schema of the retained logs so that jobs can use either source."""
    return messages.selectExpr(
        "offset AS log_offset",
        "bigint(partition) AS shard",
        "timestamp AS arrival_time",
        "string(value) AS line",
    )


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    records_per_batch: int,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Subscribe to a topic. `starting_offsets` applies only to the first run; restarts resume from the checkpoint."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": records_per_batch,
    }
    return as_topic_records(spark.readStream.load(format="kafka", **options))


def publish_to_topic(lines: DataFrame, bootstrap_servers: str, topic: str) -> DataFrame:
    """Publish the `line` column from the executors with at-least-once delivery, then read back and return the messages.

    Each message has a header with an ID unique to this call, to filter out older messages and other producers' ones.
    """
    header = f"struct('publication' AS key, binary('{uuid.uuid4()}') AS value)"
    brokers = {"kafka.bootstrap.servers": bootstrap_servers}
    offset_options = {
        "startingTimestamp": int(time.time() - CLOCK_MARGIN_S) * 1000,
        "startingOffsetsByTimestampStrategy": "latest",
    }
    lines.selectExpr("line AS value", f"array({header}) AS headers").write.save(
        format="kafka", topic=topic, **brokers
    )
    messages = lines.sparkSession.read.load(
        format="kafka",
        subscribe=topic,
        includeHeaders=True,
        **brokers,
        **offset_options,
    )
    return as_topic_records(
        messages.filter(f"array_contains(headers, {header})")
    ).select("line")
