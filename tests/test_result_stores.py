"""Tests for result sinks. Derby runs embedded in the test JVM; Redis and Kafka are mocked."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from shoptrail import jobs
from shoptrail.sinks.results import Destination
from shoptrail.sinks.serving import ServingStore
from shoptrail.streaming.runtime import StreamOptions, StreamRun
from tests.made_up import write_tables
from tests.support import (
    assert_matches_reference_sql,
    rows,
    to_sorted_rows,
    run_reference_sql,
)


def count_rows_per_task(df):
    return rows(df.groupBy("task_id").count())


@pytest.fixture
def url(spark, tmp_path):
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_kafka_publish_returns_only_messages_from_current_run(
    spark, odd_shop, tmp_path, monkeypatch
):
    calls, topic_path = {}, str(tmp_path / "topic")

    def fake_save(writer, **options):
        calls["write"] = options
        writer.parquet(topic_path)

    def fake_load(reader, **options):
        calls["read"] = options
        old_df = spark.sql("SELECT 'an older message' AS value, NULL AS headers")
        return (
            reader.parquet(topic_path)
            .union(old_df)
            .selectExpr("*", "0 AS offset", "0 AS partition", "now() AS timestamp")
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    with pytest.raises(ValueError, match="topic"):
        jobs.ad_click_publish(spark, odd_shop, kafka_servers="stand-in")
    published_df = jobs.ad_click_publish(
        spark, odd_shop, kafka_servers="stand-in", topic="replay"
    )
    assert_matches_reference_sql(published_df, jobs.ad_click_publish, odd_shop)
    assert calls["write"]["topic"] == calls["read"]["subscribe"] == "replay"
    assert calls["read"]["includeHeaders"] and calls["read"]["startingTimestamp"] > 0


def test_kafka_source_sets_max_offsets_per_trigger(spark, odd_shop, monkeypatch):
    def fake_load(_, **options):
        read_options.update(options)
        return spark.sql(
            "SELECT 1L AS offset, 2 AS partition, now() AS timestamp, binary('text') AS value"
        )

    read_options = {}
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    run = StreamRun(
        spark,
        odd_shop,
        "job",
        StreamOptions(kafka_servers="stand-in", records_per_batch=500),
    )
    assert rows(run.records("ads_log").drop("arrival_time")) == [(1, 2, "text")]
    assert (
        read_options["format"],
        read_options["subscribe"],
        read_options["maxOffsetsPerTrigger"],
    ) == ("kafka", "ads_log", 500)


def test_jdbc_rerun_replaces_task_rows_without_duplicates(spark, odd_shop, url):
    for task_id, limit in [("june", 5), ("o'clock", 2), ("june", 3)]:
        jobs.top_categories(
            spark,
            odd_shop,
            limit=limit,
            destination=Destination(jdbc_url=url, task_id=task_id),
        )
    assert count_rows_per_task(spark.read.jdbc(url, "category_top10")) == [
        ("june", 3),
        ("o'clock", 2),
    ]

    for _ in range(2):
        jobs.task_top_categories(spark, odd_shop, [0], Destination(jdbc_url=url))
    assert count_rows_per_task(spark.read.jdbc(url, "task_top_categories")) == [(0, 10)]


def test_rebuild_replaces_stale_values_and_is_idempotent(spark, odd_shop, tmp_path):
    stale_df = spark.sql(
        "SELECT 'top3_ads_per_day:2019-06-24' AS hash_key, 'north' AS field, '[]' AS value"
    )
    ServingStore(spark, str(tmp_path)).put(stale_df)
    for _ in range(2):
        rebuilt_df = jobs.serving_store_rebuild(spark, odd_shop, output=str(tmp_path))
        assert_matches_reference_sql(rebuilt_df, jobs.serving_store_rebuild, odd_shop)


@pytest.fixture
def redis_commands(tmp_path, monkeypatch):
    """Mock Redis with a client that logs each pipeline to a file. Return a function that reads the logged commands."""

    class RecordingClient:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def pipeline(self, transaction):
            self.commands = []
            return self

        def execute_command(self, *command):
            self.commands.append(command)

        def execute(self):
            Path(tmp_path, f"{uuid.uuid4()}.json").write_text(json.dumps(self.commands))

        def sscan_iter(self, key, count):
            return iter([b"12345", b"not a user"])

    monkeypatch.setattr(
        "shoptrail.streaming.runtime.redis_connector", lambda url: RecordingClient
    )
    return lambda: {
        tuple(command)
        for file in tmp_path.glob("*.json")
        for command in json.loads(file.read_text())
    }


def test_streaming_redis_writes_match_rebuild_output(spark, odd_shop, redis_commands):
    jobs.ad_click_totals(spark, odd_shop, StreamOptions(redis_url="redis://stand-in"))
    jobs.area_top_ads(spark, odd_shop, StreamOptions(redis_url="redis://stand-in"))
    assert redis_commands() == {
        ("HSET", *row)
        for row in to_sorted_rows(
            run_reference_sql(jobs.serving_store_rebuild, odd_shop)
        )
    }


def test_blacklist_reads_existing_redis_bans_and_writes_new_ones(
    spark, odd_shop, redis_commands
):
    banned_df = jobs.ad_blacklist(
        spark, odd_shop, options=StreamOptions(redis_url="redis://stand-in")
    )
    assert (12345, False) in rows(banned_df)
    assert redis_commands() == {
        ("SADD", "blacklist", str(user_id))
        for user_id, _ in rows(banned_df)
        if user_id != 12345
    }
