"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from shoptrail import jobs
from shoptrail.plain_sql import has_plain_sql
from shoptrail.session import SHUFFLE_PARTITIONS
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.daily_files import EventLog
from shoptrail.sinks.keyed_table import KeyedTable
from shoptrail.sinks.serving import ServingStore
from shoptrail.streaming.runtime import STREAMING_SETTINGS, StreamOptions, StreamRun
from shoptrail.streaming.tables import AREA_TOTALS, CITY_TOTALS
from tests.made_up import (
    BAD_LINES,
    HOUR,
    JUNE_24_MS,
    MINUTE,
    make_action,
    add_file,
    line,
    generate_edge_case_tables,
    records,
    write_tables,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_table,
    make_test_params,
    get_final_plan,
    job_name,
    run_duckdb_query,
    rows,
)

STREAMED_TABLES = ("ads_log", "ad_impression_log", "user_visit_action")
JOBS_REQUIRING_ARRIVAL_ORDER = [
    jobs.gate_ad_clicks,
    jobs.ad_traffic_monitor,
    jobs.shared_blacklist_gate,
]
STREAMING_JOBS = [
    jobs.ad_traffic_monitor,
    jobs.ad_click_dedup,
    jobs.ad_day_close,
    jobs.ad_click_trend,
    jobs.ad_sliding_minute,
    jobs.ad_impression_match,
    jobs.ad_click_runs,
    jobs.gate_ad_clicks,
    jobs.parse_ad_clicks,
    jobs.ad_blacklist,
    jobs.ad_click_totals,
    jobs.area_ad_totals,
    jobs.user_ad_counts,
    jobs.area_top_ads,
    jobs.live_top_products,
    jobs.city_ad_traffic,
    jobs.unpaid_order_alerts,
    jobs.ad_hourly_spikes,
    jobs.ad_live_reach,
    jobs.shared_blacklist_gate,
]
JOBS_WITH_EXPIRING_STATE = [
    jobs.ad_click_dedup,
    jobs.ad_sliding_minute,
    jobs.city_ad_traffic,
    jobs.ad_hourly_spikes,
]


@pytest.fixture(autouse=True)
def two_partitions(spark):
    """Use two shuffle partitions, since each has its own state store that is slow to open."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "2")
    yield
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


class StreamHarness:
    """Append rows to a file source and resume a streaming job from its checkpoint on each run."""

    def __init__(
        self, spark, base_dir, job, max_delay_s=None, preview_rows=0, **tables
    ):
        self.spark, self.job = spark, job
        self.source = write_tables(base_dir / "source", **tables)
        self.options = StreamOptions(
            output=str(base_dir / "output"),
            max_delay_s=max_delay_s,
            preview_rows=preview_rows,
        )
        self.folder = f"{self.options.output}/{job.__name__}"

    def run(self, **new_rows):
        for table_name, table_rows in new_rows.items():
            add_file(self.source, table_name, table_rows)
        return self.job(self.spark, self.source, options=self.options)


def clicks(*lines):
    return records([(int(log_line.split(" ")[0]), log_line) for log_line in lines])


def run_with_injected_failures(harness, monkeypatch, **new_rows):
    """Fail once per table, after the write but before the batch commits, and restart the job after each failure."""
    failed_paths = set()

    def inject_failure_after(original_write):
        def write_then_fail(table, *args):
            original_write(table, *args)
            if table.path not in failed_paths:
                failed_paths.add(table.path)
                raise RuntimeError("made-up failure")

        return write_then_fail

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_write", inject_failure_after(KeyedTable._write))
        patch.setattr(EventLog, "append", inject_failure_after(EventLog.append))
        while True:
            try:
                return harness.run(**new_rows)
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
                assert not harness.spark.streams.active
                new_rows = {}


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_results_are_unaffected_by_batching_failures_and_restarts(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    rng = random.Random(3)
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES}
    if job not in JOBS_REQUIRING_ARRIVAL_ORDER:
        streamed_tables = {
            name: rng.sample(log, len(log)) for name, log in streamed_tables.items()
        }
    first_batch, second_batch, third_batch = (
        {
            name: log[len(log) * i // 3 : len(log) * (i + 1) // 3]
            for name, log in streamed_tables.items()
        }
        for i in range(3)
    )
    harness = StreamHarness(spark, tmp_path, job, **tables)
    harness.run(**first_batch)
    run_with_injected_failures(harness, monkeypatch, **second_batch)
    if has_plain_sql(job):
        assert_matches_reference_sql(harness.run(**third_batch), job, harness.source)
    else:
        assert rows(harness.run(**third_batch)) == rows(job(spark, harness.source))

    if job is jobs.ad_traffic_monitor:
        for spec in (CITY_TOTALS, AREA_TOTALS):
            totals_sql = f"SELECT {', '.join(spec.key)}, count(*) AS click_count FROM passed_clicks GROUP BY ALL"
            assert_same_table(
                KeyedTable(spark, harness.folder, spec).read().toArrow(),
                run_duckdb_query(harness.source, totals_sql),
            )


@pytest.mark.parametrize(
    "job", make_test_params(JOBS_WITH_EXPIRING_STATE, usually=2), ids=job_name
)
def test_watermark_evicts_state_without_dropping_events_within_max_delay(
    spark, tmp_path, job
):
    def make_events(*minutes):
        return {
            "ads_log": clicks(
                *[line(JUNE_24_MS + minute * MINUTE) for minute in minutes]
            ),
            "ad_impression_log": clicks(
                *[line(JUNE_24_MS + (minute - 5) * MINUTE) for minute in minutes[::2]]
            ),
        }

    def count_state_rows():
        checkpoint_dir = next(Path(harness.folder).glob("checkpoints/*/state")).parent
        return spark.read.format("statestore").load(str(checkpoint_dir)).count()

    harness = StreamHarness(spark, tmp_path, job, max_delay_s=3600)
    latest_minute = 30 * 1440 + 10
    harness.run(
        **make_events(*range(0, latest_minute, 1440), latest_minute - 60, latest_minute)
    )
    initial_state_count = count_state_rows()
    assert_matches_reference_sql(
        harness.run(**make_events(latest_minute - 60, latest_minute + 1)),
        job,
        harness.source,
    )
    assert count_state_rows() < initial_state_count / 4


def test_area_totals_can_use_live_blacklist_from_another_job(spark, odd_shop, tmp_path):
    jobs.ad_blacklist(spark, odd_shop, options=StreamOptions(output=str(tmp_path)))
    totals_df = jobs.area_ad_totals(spark, odd_shop, f"{tmp_path}/ad_blacklist")
    restated_df = jobs.blacklist_restated_totals(spark, odd_shop)
    assert rows(totals_df.groupBy().sum("click_count")) == rows(
        restated_df.groupBy().sum("net_clicks")
    )


def test_gate_accepts_entire_interval_split_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.gate_ad_clicks)
    harness.run(ads_log=clicks(*[line(JUNE_24_MS)] * 100))
    accepted_df = harness.run(
        ads_log=clicks(
            line(JUNE_24_MS + 4999),
            line(JUNE_24_MS + 5000),
            line(JUNE_24_MS + 5000, ad=2),
        )
    )
    assert accepted_df.count() == 101


def test_ban_added_to_source_applies_from_next_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.gate_ad_clicks)
    harness.run(ads_log=clicks(line(JUNE_24_MS, user=1)))
    accepted_df = harness.run(
        banned_users=[{"user_id": 1}],
        ads_log=clicks(*[line(JUNE_24_MS + 1, user_id) for user_id in (1, 2)]),
    )
    assert rows(accepted_df.select("user_id")) == [(1,), (2,)]


def test_shared_blacklist_keeps_entries_per_writer_and_ignores_dropped_clicks(
    spark, tmp_path, capsys
):
    harness = StreamHarness(
        spark, tmp_path, jobs.shared_blacklist_gate, preview_rows=None
    )
    blacklist, (user1_df, user2_df) = Blacklist(spark, harness.folder), (
        spark.sql(f"SELECT {user_id}L AS user_id") for user_id in (1, 2)
    )
    blacklist.add("moderators", user1_df)
    harness.run(
        ads_log=clicks(*[line(JUNE_24_MS, user_id) for user_id in (1, 2)] * 100)
    )
    assert capsys.readouterr().out.count("|north|") == 10
    assert rows(blacklist.users()) == [(1,), (2,)]

    blacklist.withdraw("moderators", user1_df.union(user2_df))
    outcomes_df = harness.run(
        ads_log=clicks(
            *[
                line(JUNE_24_MS + ms, user_id)
                for ms in (MINUTE, HOUR)
                for user_id in (1, 2)
            ]
        )
    )
    assert [row[1:] for row in rows(outcomes_df)] == [(1, 2, 100, 0), (2, 100, 0, 2)]


@pytest.mark.parametrize("lost", ["click_counters", "blacklist", "city_ad_totals"])
def test_restart_completes_partially_written_batch(spark, tmp_path, monkeypatch, lost):
    def write_or_fail(table, *args):
        if f"/{lost}" in table.path.removeprefix(harness.folder):
            raise RuntimeError("made-up failure")
        original_write(table, *args)

    harness = StreamHarness(spark, tmp_path, jobs.ad_traffic_monitor)
    original_write = KeyedTable._write
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(KeyedTable, "_write", write_or_fail)
        harness.run(
            ads_log=clicks(
                *[line(JUNE_24_MS)] * 100,
                *[line(JUNE_24_MS, user=2)] * 60,
                line(JUNE_24_MS + MINUTE),
            )
        )
    assert (
        harness.run(
            ads_log=clicks(line(JUNE_24_MS + HOUR), line(JUNE_24_MS + HOUR, user=2))
        )
        .first()
        .click_count
        == 161
    )


def test_batch_writes_only_new_or_updated_matches(spark, tmp_path):
    def count_latest_version_rows():
        return pq.read_table(max(Path(harness.folder, "seekers").glob("v*"))).num_rows

    harness = StreamHarness(spark, tmp_path, jobs.ad_impression_match)
    harness.run(
        ads_log=clicks(*[line(JUNE_24_MS + ms) for ms in range(5000)]),
        ad_impression_log=clicks(line(JUNE_24_MS)),
    )
    harness.run(ads_log=clicks(line(JUNE_24_MS + 5000)))
    assert count_latest_version_rows() == 1
    matches_df = harness.run(ad_impression_log=clicks(line(JUNE_24_MS + 4998)))
    assert count_latest_version_rows() == 3
    assert sorted(row.delay_ms for row in matches_df.collect()) == sorted(
        [*range(4998), 0, 1, 2]
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_matching_reads_batch_once_with_hot_keys_and_invalid_lines(
    spark, tmp_path, hot_groups, monkeypatch, copies
):
    def spy_exit(run, *exc_info):
        original_exit(run, *exc_info)
        input_row_counts.update(
            {query.name: query.lastProgress.numInputRows for query in run._queries}
        )

    input_row_counts = {}
    original_exit = StreamRun.__exit__
    monkeypatch.setattr(StreamRun, "__exit__", spy_exit)
    impression_lines = [line(JUNE_24_MS, user_id) for user_id in range(200)] + BAD_LINES
    click_lines = [
        line(JUNE_24_MS + 5, user_id) for user_id in [*range(100, 300), *[150] * copies]
    ] + BAD_LINES
    harness = StreamHarness(spark, tmp_path, jobs.ad_impression_match)
    matches_df = harness.run(
        ads_log=records([(JUNE_24_MS, log_line) for log_line in click_lines]),
        ad_impression_log=records(
            [(JUNE_24_MS, log_line) for log_line in impression_lines]
        ),
    )
    assert_matches_reference_sql(matches_df, jobs.ad_impression_match, harness.source)
    assert input_row_counts["ad_impression_match.matches"] == len(
        impression_lines
    ) + len(click_lines)


def test_matching_reaggregates_only_clicks_and_accepts_equal_timestamps(
    spark, tmp_path, monkeypatch
):
    def spy_upsert(table, updates_df, **options):
        plans[table.spec.name] = get_final_plan(updates_df.select("*"))
        original_upsert(table, updates_df, **options)

    plans, original_upsert = {}, KeyedTable.upsert
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    harness = StreamHarness(spark, tmp_path, jobs.ad_impression_match)
    harness.run(
        ads_log=clicks(line(JUNE_24_MS)), ad_impression_log=clicks(line(JUNE_24_MS - 1))
    )
    assert re.findall("HashAggregate|Window", plans["seekers"])[:3] == [
        "HashAggregate",
        "HashAggregate",
        "Window",
    ]
    matches_df = harness.run(
        ads_log=clicks(line(JUNE_24_MS)),
        ad_impression_log=clicks(*[line(JUNE_24_MS)] * 2),
    )
    assert rows(matches_df.select("delay_ms")) == [(0,), (0,)]


def test_large_batch_is_matched_in_small_partitions(
    spark, tmp_path, small_tasks, monkeypatch
):
    def spy_upsert(table, updates_df, **options):
        partition_sizes.extend(
            size
            for _, size in updates_df.groupBy(spark_partition_id()).count().collect()
        )
        original_upsert(table, updates_df, **options)

    partition_sizes = []
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    matches_df = StreamHarness(spark, tmp_path, jobs.ad_impression_match).run(
        ads_log=clicks(
            *[line(JUNE_24_MS + user_id, user_id) for user_id in range(1000)]
        ),
        ad_impression_log=clicks(
            *[line(JUNE_24_MS, user_id) for user_id in range(1000)]
        ),
    )
    assert rows(matches_df.select("user_id", "delay_ms")) == [
        (user_id, user_id) for user_id in range(1000)
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 100


def test_clicks_are_joined_to_matches_in_small_partitions(spark, tmp_path, small_tasks):
    matches_df = StreamHarness(spark, tmp_path, jobs.ad_impression_match).run(
        ads_log=clicks(
            *[line(JUNE_24_MS + user_id, user_id) for user_id in range(2000)]
        ),
        ad_impression_log=clicks(line(JUNE_24_MS, 7)),
    )
    partition_sizes = [
        size for _, size in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 150
    assert rows(matches_df.select("user_id", "delay_ms").dropna()) == [(7, 7)]


def test_trend_preview_prints_all_buckets_in_order(spark, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path, jobs.ad_click_trend, preview_rows=10)
    harness.run(
        ads_log=records(
            [(JUNE_24_MS, line(JUNE_24_MS - bucket * 10_000)) for bucket in range(1200)]
        )
    )
    expected_lines = [
        f"{datetime(2019, 6, 24) - timedelta(seconds=10 * bucket)} 1"
        for bucket in reversed(range(1200))
    ]
    assert capsys.readouterr().out.splitlines()[1:] == expected_lines


def test_follow_mode_requires_output_path(spark, odd_shop):
    with pytest.raises(ValueError, match="output folder"):
        jobs.ad_blacklist(spark, odd_shop, options=StreamOptions(follow=True))


def test_late_click_merges_two_click_runs(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.ad_click_runs)
    assert (
        harness.run(
            ads_log=clicks(line(JUNE_24_MS), line(JUNE_24_MS + 10 * MINUTE))
        ).count()
        == 2
    )
    merged_df = harness.run(ads_log=clicks(line(JUNE_24_MS + 5 * MINUTE, ad=2)))
    assert rows(merged_df) == [
        (1, datetime(2019, 6, 24), datetime(2019, 6, 24, 0, 10), 3, 2)
    ]


def test_late_clicks_trigger_and_retract_spike_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.ad_hourly_spikes)
    assert harness.run(ads_log=clicks(*[line(JUNE_24_MS + 24 * HOUR)] * 20)).isEmpty()
    assert rows(harness.run(ads_log=clicks(line(JUNE_24_MS, ad=2)))) == [
        (1, datetime(2019, 6, 25), 20, 0)
    ]
    assert harness.run(ads_log=clicks(*[line(JUNE_24_MS + HOUR)] * 97)).isEmpty()


def test_late_arriving_payment_retracts_unpaid_order_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.unpaid_order_alerts)
    order = make_action(
        "s", "2019-06-24 10:00:00", order_category_ids="1", order_product_ids="5,6,6"
    )
    assert harness.run(user_visit_action=[order]).count() == 2
    on_time_payment = make_action(
        "other", "2019-06-24 10:30:00", pay_category_ids="1", pay_product_ids="5"
    )
    overdue_payment = make_action(
        "s", "2019-06-24 10:30:01", pay_category_ids="1", pay_product_ids="6"
    )
    assert rows(harness.run(user_visit_action=[on_time_payment, overdue_payment])) == [
        (1, datetime(2019, 6, 24, 10), 6, 2)
    ]


def test_locations_with_colliding_hash_fields_are_summed_across_batches(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, jobs.ad_click_totals)
    harness.run(ads_log=clicks(line(JUNE_24_MS, place="a_b c")))
    assert harness.run(ads_log=clicks(line(JUNE_24_MS, place="a b_c"))).count() == 2
    assert rows(ServingStore(spark, harness.folder).read()) == [
        ("date:area:city:ads", "2019-06-24_a_b_c_1", "2")
    ]


def test_trend_evicts_state_outside_one_minute_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, jobs.ad_click_trend)
    harness.run(
        ads_log=clicks(*[line(JUNE_24_MS + minute * MINUTE) for minute in range(50)])
    )
    assert rows(harness.run(ads_log=clicks(line(JUNE_24_MS + 50 * MINUTE)))) == [
        (datetime(2019, 6, 24, 0, 50), 1)
    ]
    assert (
        spark.read.format("statestore")
        .load(f"{harness.folder}/checkpoints/trend")
        .count()
        <= 3
    )


@pytest.mark.parametrize("job", [jobs.area_top_ads, jobs.ad_blacklist], ids=job_name)
def test_invalid_lines_are_quarantined_and_spark_config_is_restored(
    spark, odd_shop, tmp_path, job
):
    job(spark, odd_shop, options=StreamOptions(output=str(tmp_path)))
    rejected_df = spark.read.parquet(f"{tmp_path}/{job.__name__}/ads_log_rejects")
    assert {row.line for row in rejected_df.collect()} == {*BAD_LINES, "the last word"}
    assert not set(STREAMING_SETTINGS) & set(spark.conf.getAll)


def test_files_per_batch_splits_input_and_each_batch_writes_one_file(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        ads_log=clicks(*[line(JUNE_24_MS, user_id) for user_id in range(50)]),
    )
    add_file(
        source,
        "ads_log",
        clicks(*[line(JUNE_24_MS, user_id) for user_id in range(25, 75)]),
    )
    counts_df = jobs.user_ad_counts(
        spark, source, StreamOptions(output=str(tmp_path), files_per_batch=1)
    )
    assert len(counts_df.inputFiles()) == 2
    assert_matches_reference_sql(counts_df, jobs.user_ad_counts, source)


def test_replaying_published_lines_produces_same_totals(spark, odd_shop, tmp_path):
    jobs.ad_click_publish(spark, odd_shop, output=str(tmp_path))
    replayed_df = jobs.user_ad_counts(
        spark, odd_shop, StreamOptions(text_folder=str(tmp_path))
    )
    assert_matches_reference_sql(replayed_df, jobs.user_ad_counts, odd_shop)


def test_follow_mode_applies_new_ban_without_restart(spark, tmp_path):
    source = write_tables(tmp_path / "source", ads_log=clicks(line(JUNE_24_MS, user=1)))
    totals_table = KeyedTable(spark, f"{tmp_path}/area_ad_totals", AREA_TOTALS)

    def wait_for_committed_total(commit_id):
        deadline = time.monotonic() + 120
        while commit_id != totals_table.last_commit():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)
        return totals_table.read().first().click_count

    with ThreadPoolExecutor(1) as pool:
        options = StreamOptions(output=str(tmp_path), follow=True, batch_seconds=1)
        job_future = pool.submit(jobs.area_ad_totals, spark, source, options=options)
        try:
            assert wait_for_committed_total("batch-0") == 1
            add_file(source, "banned_users", [{"user_id": 1}])
            add_file(
                source,
                "ads_log",
                clicks(line(JUNE_24_MS, user=1), line(JUNE_24_MS, user=2)),
            )
            assert wait_for_committed_total("batch-1") == 2
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert job_future.result().first().click_count == 2
