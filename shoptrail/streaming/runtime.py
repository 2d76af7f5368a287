"""Shared runtime for streaming jobs: sources, output folders, triggers and sinks.

Aggregation state is stored in RocksDB, on executor disks and in the checkpoint. Each batch writes only the keys it
updated.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.functions.actions import decode_actions
from shoptrail.functions.ad_lines import parse_ad_events, get_rejected_records
from shoptrail.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    get_shuffle_partitions,
)
from shoptrail.sinks.daily_files import EventLog
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sinks.serving import ServingStore, redis_connector
from shoptrail.sources.kafka import stream_topic
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import stream_table
from shoptrail.sources.text import stream_lines
from shoptrail.workspace import cached, resolve_output_folder

STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for a watermark, so a batch without data would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reduce small-batch overhead: avoid empty cached partitions and launching a job just to list a few folders.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Maximum batch size per shuffle partition when processing a backlog of files.
BATCH_BYTES_PER_PARTITION = 256 << 20
PREVIEW_ROWS = 10

# Takes a micro-batch and a commit ID that stays the same when the batch is replayed after a restart.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job options. By default, a job processes all currently available data and then returns its result.

    output: folder for the job's tables and checkpoints; reuse it to resume a stopped job
    follow: keep running batches until stopped; requires an output folder
    batch_seconds: trigger interval in follow mode
    files_per_batch: maximum files per batch; defaults to enough to fill all tasks
    records_per_batch: maximum Kafka records per batch
    preview_rows: rows to print per batch; defaults to ten in follow mode and none otherwise
    max_delay_s: watermark delay, after which state is evicted and late events are dropped; unlimited by default
    kafka_servers: read the ad topics from these brokers instead of the source's retained logs
    text_folder: read the ad topics from published text files instead
    redis_url: Redis server to mirror serving entries and bans to
    """

    output: str | None = None
    follow: bool = False
    batch_seconds: int = 5
    files_per_batch: int | None = None
    records_per_batch: int = 10_000_000
    preview_rows: int | None = None
    max_delay_s: int | None = None
    kafka_servers: str | None = None
    text_folder: str | None = None
    redis_url: str | None = None


class StreamRun:
    """Context manager for one job run, stored in `<output>/<job>`.

    Start queries inside the `with` block; exiting it waits for them to terminate. If one query fails, the others are
    stopped and the error is raised.
    """

    def __init__(
        self, spark: SparkSession, source: str, job: str, options: StreamOptions
    ):
        if options.follow and not options.output:
            raise ValueError(
                "a job that runs until stopped needs an output folder, to be read and resumed from"
            )
        self.spark = spark
        self.source = source
        self.job = job
        self.options = options
        self.folder = f"{resolve_output_folder(spark, options.output)}/{job}"
        self.redis = redis_connector(options.redis_url)
        self.preview_rows = (
            PREVIEW_ROWS * options.follow
            if options.preview_rows is None
            else options.preview_rows
        )
        self._queries: list[StreamingQuery] = []
        self._cleanup = ExitStack()

    def __enter__(self) -> "StreamRun":
        # Streaming shuffle partitions are never coalesced, and each has its own state store.
        settings = {
            **STREAMING_SETTINGS,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark)),
        }
        self._cleanup.enter_context(default_settings(self.spark, settings))
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._cleanup:
            active_queries = [] if exc_type else self._queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def catch_up(self) -> None:
        """Block until all currently available source data has been processed."""
        # Wait twice, since the first wait may return based on a source listing that started before this call.
        for query in 2 * self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries to end a run in follow mode."""
        for query in self._queries:
            query.stop()

    def records(self, topic: str) -> DataFrame:
        """Stream a topic's raw records."""
        if self.options.kafka_servers:
            starting_offsets = "latest" if self.options.follow else "earliest"
            return stream_topic(
                self.spark,
                self.options.kafka_servers,
                topic,
                self.options.records_per_batch,
                starting_offsets,
            )
        if self.options.text_folder:
            return stream_lines(
                self.spark, self.options.text_folder, topic, self._batch_limit()
            )
        return stream_table(self.spark, self.source, topic, self._batch_limit())

    def ad_events(self, topic: str) -> DataFrame:
        """Stream a topic's valid lines as typed events."""
        return parse_ad_events(self.records(topic))

    def actions(self) -> DataFrame:
        """Stream the clickstream files as decoded actions."""
        return decode_actions(
            stream_table(self.spark, self.source, ACTIONS, self._batch_limit())
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Open a keyed table in the job's folder."""
        return KeyedTable(self.spark, self.folder, spec)

    def event_log(self, name: str, schema: str, time_col: str) -> EventLog:
        """Open an append-only table in the job's folder."""
        return EventLog(self.spark, f"{self.folder}/{name}", schema, time_col)

    def preview(self, batch: DataFrame) -> None:
        """Print the first rows of a batch if previews are enabled."""
        if self.preview_rows:
            batch.show(self.preview_rows, truncate=60)

    def serving_store(self) -> ServingStore:
        """Open the job's serving store. To repair it, run `serving_store_rebuild` with the job's folder as output."""
        return ServingStore(self.spark, self.folder, self.redis)

    def append_files(
        self, name: str, stream: DataFrame, *partition_by: str
    ) -> Callable[[], DataFrame]:
        """Append a stateless stream to a Parquet table exactly once, and return a function that reads the table."""
        path = f"{self.folder}/{name}"
        self._start(
            name,
            stream.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", path),
        )
        return lambda: self.spark.read.schema(stream.schema).parquet(path)

    def set_aside_invalid(self, topic: str) -> Callable[[], DataFrame]:
        """Write a topic's invalid records and their rejection reasons to the `<topic>_rejects` table."""
        return self.append_files(
            f"{topic}_rejects", get_rejected_records(self.records(topic))
        )

    def upsert_changes(self, spec: TableSpec, totals: DataFrame) -> KeyedTable:
        """Upsert each batch's updates to keep a table in sync with a streaming aggregate."""
        table = self.table(spec)
        self.on_batch(spec.name, totals, lambda updates, _: table.upsert(updates))
        return table

    def on_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler, preview: bool = True
    ) -> None:
        """Pass each batch's new or updated rows to `handler`. A stateful batch must be read exactly once."""
        if preview and self.preview_rows:
            self.on_cached_batch(name, stream, handler)
        else:
            self._start(
                name,
                stream.writeStream.outputMode("update").foreachBatch(
                    partial(self._hand_over, handler)
                ),
            )

    def on_cached_batch(
        self, name: str, stream: DataFrame, handler: BatchHandler, preview: bool = True
    ) -> None:
        """Like `on_batch`, but materialize the batch and its state first so `handler` can read it zero or more times."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                batch.select().write.format("noop").mode("append").save()
                if preview:
                    self.preview(batch)
                self._hand_over(handler, batch, batch_id)

        self._start(
            name, stream.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _batch_limit(self) -> dict[str, int]:
        if self.options.files_per_batch:
            return {"maxFilesPerTrigger": self.options.files_per_batch}
        return {
            "maxBytesPerTrigger": BATCH_BYTES_PER_PARTITION
            * get_shuffle_partitions(self.spark)
        }

    def _hand_over(
        self, handler: BatchHandler, batch: DataFrame, batch_id: int
    ) -> None:
        # The stream's session disables adaptive query execution, which handlers need for skewed joins. A union uses
        # the session of its left side, so a union with an empty DataFrame moves the batch to the job's session.
        empty_df = self.spark.range(1).drop("id").filter("false")
        handler(
            empty_df.unionByName(batch, allowMissingColumns=True), f"batch-{batch_id}"
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.options.follow:
            writer = writer.trigger(
                processingTime=f"{self.options.batch_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start(
            queryName=f"{self.job}.{name}",
            checkpointLocation=f"{self.folder}/checkpoints/{name}",
        )
        self._queries.append(query)
        self._cleanup.callback(query.stop)
