"""Test the physical plan properties that scalability depends on."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail import jobs
from shoptrail.operators.joins import skewed_join, split_join
from shoptrail.operators.skew import count_copies
from shoptrail.session import default_settings
from shoptrail.sources.schemas import ACTIONS
from shoptrail.workspace import get_shared_folder
from tests.made_up import JUNE_24_MS, make_action, add_file, line, records, write_tables
from tests.support import get_final_plan


def test_skewed_join_splits_hot_key_between_aggregations_on_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    ids_df = spark.range(200_000, numPartitions=8)
    events_df = ids_df.selectExpr(
        "if(id % 5 > 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with default_settings(spark, settings):
        joined_df = skewed_join(events_df, events_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").max("value", "count")
        )


@pytest.mark.parametrize("copies", [0, 400])
def test_split_join_with_aggregate_keeps_partitions_small(
    spark, hot_groups, small_tasks, copies
):
    events_df = spark.range(-copies, 2000, numPartitions=24).selectExpr(
        "nullif(greatest(id, 0), 1) AS key"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = split_join(
            events_df, events_df.groupBy("key").count(), ["key"], "left"
        )
        actual = joined_df.select("*", spark_partition_id()).collect()
    expected = (
        [(0, copies + 1)] * (copies + 1)
        + [(None, None)]
        + [(key, 1) for key in range(2, 2000)]
    )
    assert Counter((key, count) for key, count, _ in actual) == Counter(expected)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 150


def test_split_join_uses_more_partitions_for_wide_rows(spark, small_tasks):
    keys_df = spark.range(2000)
    joined_df = split_join(keys_df, keys_df, ["id"], weight=2)
    assert joined_df.count() == 2000 and joined_df.rdd.getNumPartitions() == 40


@pytest.mark.parametrize(
    "job",
    [
        jobs.filter_sessions,
        jobs.approx_ad_audience_overlap,
        jobs.products_ordered_together,
    ],
)
def test_all_pairs_jobs_avoid_cross_joins(spark, odd_shop, job):
    plan = get_final_plan(job(spark, odd_shop))
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def assert_balanced_partitions(df, expected_count):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert (
        sum(sizes) == expected_count
        and len(sizes) == 8
        and max(sizes) < 2 * expected_count / 8
    )


def test_scripted_account_pairs_are_balanced_across_partitions(spark, tmp_path):
    clicks = [
        make_action(
            "s", None, user_id=user, click_category_id=1, click_product_id=product
        )
        for user in range(1501)
        for product in range(5 + (user == 700))
    ]
    pairs_df = jobs.scripted_account_pairs(
        spark, write_tables(tmp_path, user_visit_action=clicks)
    )
    assert_balanced_partitions(pairs_df, 1501 * 1500 // 2)
    pair_counts_df = (
        pairs_df.filter("user_a < user_b")
        .distinct()
        .groupBy("shared_products", "similarity")
        .count()
    )
    assert sorted(pair_counts_df.collect()) == [
        (5, 5 / 6, 1500),
        (5, 1, 1500 * 1499 // 2),
    ]


def test_ad_pairs_are_balanced_across_partitions(spark, tmp_path):
    log = records([(JUNE_24_MS, line(JUNE_24_MS, ad=ad)) for ad in range(500)])
    assert_balanced_partitions(
        jobs.approx_ad_audience_overlap(
            spark, write_tables(tmp_path, ad_impression_log=log)
        ),
        124_750,
    )


def test_quality_report_scales_shuffle_partitions_with_row_count(
    spark, tmp_path, small_tasks
):
    actions = [make_action(f"s{i % 1900}", "2019-06-05 10:00:00") for i in range(2000)]
    report_df = jobs.action_quality_report(
        spark, write_tables(tmp_path, user_visit_action=actions)
    )
    shuffles = re.findall(
        r"hashpartitioning\(date#.*, (\d+)\), (\w+)", get_final_plan(report_df)
    )
    assert set(shuffles) == {("20", "REPARTITION_BY_NUM")}
    assert ("repeated_row", 100, 2000) in report_df.collect()


def test_quality_report_scales_shuffle_partitions_with_row_size(
    spark, tmp_path, small_tasks, monkeypatch
):
    def get_partition_counts(keyword):
        actions = [
            make_action(f"s{i % 900}", "2019-06-05 10:00:00", search_keyword=keyword)
            for i in range(1000)
        ]
        source = write_tables(tmp_path / str(len(keyword)), user_visit_action=actions)
        report_df = jobs.action_quality_report(spark, source)
        assert ("repeated_row", 100, 1000) in report_df.collect()
        return set(
            re.findall(
                r"hashpartitioning\(date#.*, (\d+)\), REPARTITION_BY_NUM",
                get_final_plan(report_df),
            )
        )

    monkeypatch.setattr(
        "shoptrail.operators.skew.BYTES_PER_TASK", 200_000, raising=False
    )
    assert get_partition_counts("é") == {"10"}
    assert get_partition_counts("é" * 2000) == {"21"}


def test_quality_report_uses_small_input_partitions_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    def count_copies_spy(raw_df):
        partition_sizes.extend(
            size for _, size in raw_df.groupBy(spark_partition_id()).count().collect()
        )
        return count_copies(raw_df)

    partition_sizes = []
    monkeypatch.setattr(
        "shoptrail.plans.warehouse.quality.count_copies", count_copies_spy
    )
    actions = [make_action("s", "2019-06-05 10:00:00")]
    source = write_tables(tmp_path, user_visit_action=actions)
    for _ in range(11):
        add_file(source, ACTIONS, actions)
    # Spark adds a 4 MB open cost to each file's size when planning input partitions.
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_conf = spark.conf.getAll
        report_df = jobs.action_quality_report(spark, source)
        assert report_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert (
        partition_sizes == [4, 4, 4] and ("repeated_row", 11, 12) in report_df.collect()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session({}))
