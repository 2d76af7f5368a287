import re
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from shoptrail import jobs
from shoptrail.operators.skew import count_copies
from shoptrail.plans.warehouse.layout import QUARANTINE
from shoptrail.plans.warehouse.merges import (
    DAILY_CATEGORIES,
    SESSIONS,
    IncrementalTable,
)
from shoptrail.session import default_settings
from shoptrail.sinks.daily_files import replace_days
from shoptrail.sinks.keyed_table import KeyedTable
from shoptrail.sources.schemas import ACTIONS, SCHEMAS
from shoptrail.sources.tables import read_actions, read_table
from tests.made_up import make_action, add_file, write_tables
from tests.support import (
    assert_matches_reference_sql,
    get_final_plan,
    rows,
    count_shuffled_rows,
)


def test_load_overwrites_tables_and_jobs_read_them_from_catalog(
    spark, odd_shop, empty_shop, capsys
):
    jobs.warehouse_load(spark, empty_shop, "loaded")
    jobs.warehouse_load(spark, odd_shop, "loaded", tables=list(SCHEMAS))
    assert "|city_id|city_name|" in capsys.readouterr().out
    assert rows(spark.table(f"loaded.{ACTIONS}").drop("day")) == rows(
        read_table(spark, odd_shop, ACTIONS)
    )
    for job in (jobs.area_top_products, jobs.area_ad_totals):
        assert_matches_reference_sql(job(spark, "catalog:loaded"), job, odd_shop)


def test_date_bounds_prune_partitions_of_loaded_and_compacted_tables(
    spark, odd_shop, tmp_path
):
    jobs.warehouse_load(spark, odd_shop, "pruned", tables=[ACTIONS], preview_rows=0)
    jobs.compact_actions(spark, odd_shop, output=str(tmp_path))
    date_bounds = ("2019-06-05", "2019-06-10")
    columns = ["date", "session_id", "action_time"]
    expected_rows = set(
        rows(read_actions(spark, odd_shop, *date_bounds).select(columns))
    )
    assert any(day is None for day, *_ in expected_rows)
    for source in ("catalog:pruned", str(tmp_path)):
        actions_df = read_actions(spark, source, *date_bounds).select(columns)
        assert set(rows(actions_df)) == expected_rows
        assert re.search(
            r"PartitionFilters: \[.*day#\d+ >= 2019-06-05.*invalid",
            get_final_plan(actions_df.select("date")),
        )


def test_schema_mismatch_aborts_entire_load(spark, tmp_path):
    source = write_tables(tmp_path)
    pq.write_table(
        pa.table({"city_id": ["1"], "area": ["north"]}),
        tmp_path / "city_info.parquet" / "part-000.parquet",
    )
    with pytest.raises(ValueError, match="city_info lacks"):
        jobs.warehouse_load(spark, source, "refused")
    assert not spark.catalog.databaseExists("refused")


def test_valid_and_quarantined_counts_sum_to_input_count_after_rerun(
    spark, odd_shop, tmp_path
):
    jobs.normalize_actions(spark, odd_shop, str(tmp_path))
    valid_df = jobs.normalize_actions(spark, odd_shop, str(tmp_path))
    quarantined_df = KeyedTable(spark, str(tmp_path), QUARANTINE).read()
    raw_df = read_table(spark, odd_shop, ACTIONS)
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert quarantined_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert rows(quarantined_df.select("reason").distinct()) == [
        ("bad_date",),
        ("bad_time",),
        ("no_session",),
    ]
    assert (tmp_path / "actions" / "date=2019-06-24").is_dir()


def test_compacting_one_day_preserves_other_partitions(spark, odd_shop, tmp_path):
    def get_files_by_partition():
        return {
            file.parent.name: file.name for file in tmp_path.rglob("part-*.parquet")
        }

    day_count = jobs.compact_actions(spark, odd_shop, output=str(tmp_path)).count()
    initial_files = get_files_by_partition()
    assert len(list(tmp_path.rglob("part-*.parquet"))) == day_count
    assert (
        jobs.compact_actions(spark, odd_shop, ["2019-06-24"], str(tmp_path)).count()
        == 1
    )
    assert [
        day
        for day, name in get_files_by_partition().items()
        if name != initial_files[day]
    ] == ["day=2019-06-24"]

    recompaction_stats = rows(jobs.compact_actions(spark, str(tmp_path)))
    assert len(recompaction_stats) == day_count and not any(
        removed_count for *_, removed_count in recompaction_stats
    )


def test_high_volume_day_is_compacted_in_small_partitions_into_one_file(
    spark, tmp_path, small_tasks, monkeypatch
):
    def spy_replace_days(deduplicated_df, *args):
        partition_sizes.extend(
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return replace_days(deduplicated_df, *args)

    partition_sizes = []
    monkeypatch.setattr(
        "shoptrail.plans.warehouse.layout.replace_days", spy_replace_days
    )
    actions = [make_action(f"s{i % 1900}", "2019-06-05 10:00:00") for i in range(2000)]
    source = write_tables(tmp_path / "source", user_visit_action=actions)
    output = tmp_path / "output"
    assert rows(jobs.compact_actions(spark, source, output=str(output))) == [
        ("2019-06-05", 2000, 1900, 100)
    ]
    assert max(partition_sizes) < 150 and len(list(output.rglob("part-*.parquet"))) == 1


def test_compaction_uses_small_input_partitions(spark, tmp_path, monkeypatch):
    def spy_count_copies(raw_df):
        partition_sizes.extend(
            size for _, size in raw_df.groupBy(spark_partition_id()).count().collect()
        )
        return count_copies(raw_df)

    partition_sizes = []
    monkeypatch.setattr(
        "shoptrail.plans.warehouse.layout.count_copies", spy_count_copies
    )
    actions = [make_action("s", "2019-06-05 10:00:00")]
    source = write_tables(tmp_path, user_visit_action=actions)
    for _ in range(11):
        add_file(source, ACTIONS, actions)
    # Spark adds a 4 MB open cost to each file when sizing input partitions.
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert rows(jobs.compact_actions(spark, source)) == [("2019-06-05", 12, 1, 11)]
    assert partition_sizes == [4, 4, 4]


@pytest.fixture
def small_files(spark):
    """Lower the target file size so that even a small table's partitions fill their output files."""
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        yield


def test_compaction_shuffles_each_row_once(
    spark, tmp_path, small_tasks, small_files, monkeypatch
):
    def spy_write(writer, *args, **options):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **options)

    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    high_volume_actions = [
        make_action(f"s{i % 250}", "2019-06-05 10:00:00") for i in range(300)
    ]
    low_volume_actions = [
        make_action(f"s{i}", "2019-06-06 10:00:00") for i in range(50)
    ]
    source = write_tables(
        tmp_path / "source", user_visit_action=high_volume_actions + low_volume_actions
    )
    output = tmp_path / "output"
    daily_stats = rows(jobs.compact_actions(spark, source, output=str(output)))
    assert daily_stats == [("2019-06-05", 300, 250, 50), ("2019-06-06", 50, 50, 0)]
    assert shuffled_row_counts == [350]
    file_counts = Counter(file.parent.name for file in output.rglob("part-*.parquet"))
    assert file_counts == {"day=2019-06-05": 3, "day=2019-06-06": 1}


def test_single_shuffle_compaction_preserves_edge_case_rows(
    spark, odd_shop, tmp_path, hot_groups, small_tasks, small_files
):
    edge_case_rows = pq.read_table(f"{odd_shop}/{ACTIONS}.parquet").to_pylist()
    source = write_tables(
        tmp_path / "source", user_visit_action=edge_case_rows + [{}] * 300
    )
    output = str(tmp_path / "output")
    assert_matches_reference_sql(
        jobs.compact_actions(spark, source, output=output), jobs.compact_actions, source
    )
    assert (
        jobs.compact_actions(spark, source, ["2019-06-24", "invalid"], output).count()
        == 2
    )
    assert rows(read_table(spark, output, ACTIONS).drop("day")) == rows(
        read_table(spark, source, ACTIONS).distinct()
    )


def test_compacting_empty_input_returns_empty_report(
    spark, empty_shop, odd_shop, small_files
):
    assert jobs.compact_actions(spark, empty_shop).isEmpty()
    assert jobs.compact_actions(spark, odd_shop, ["2001-01-01"]).isEmpty()


def test_compaction_rejects_source_as_output_path(spark, odd_shop):
    with pytest.raises(ValueError, match="other than its source"):
        jobs.compact_actions(spark, odd_shop, output=f"{odd_shop}/")


@pytest.mark.parametrize(
    ("rollup", "job"),
    [
        (SESSIONS, jobs.session_table_merge),
        (DAILY_CATEGORIES, jobs.category_daily_merge),
    ],
)
def test_repeated_and_overlapping_loads_do_not_double_count(
    spark, odd_shop, tmp_path, rollup, job
):
    raw_df = read_table(spark, odd_shop, ACTIONS)
    for start_day, end_day in [(4, 23), (4, 23), (17, 24)]:
        IncrementalTable(spark, str(tmp_path), rollup).merge_loads(
            raw_df, (date(2019, 6, start_day), date(2019, 6, end_day))
        )
    assert_matches_reference_sql(
        job(spark, odd_shop, loads=1, output=str(tmp_path)), job, odd_shop
    )


def test_late_arriving_data_rewrites_only_affected_day(spark, tmp_path):
    initial_actions = [
        make_action("s", f"2019-06-0{day} 10:00:00", click_category_id=5)
        for day in (1, 2)
    ]
    source = write_tables(tmp_path / "source", user_visit_action=initial_actions)
    jobs.category_daily_merge(spark, source, loads=1, output=str(tmp_path))
    add_file(
        source,
        ACTIONS,
        [
            make_action(
                "s", "2019-06-01 11:00:00", click_category_id=5, date="2019-06-03"
            )
        ],
    )

    merged_df = jobs.category_daily_merge(spark, source, output=str(tmp_path))
    assert rows(merged_df) == [
        (date(2019, 6, 1), 5, 2, 0, 0, 1),
        (date(2019, 6, 2), 5, 1, 0, 0, 0),
    ]
    assert pq.read_table(max((tmp_path / "daily_categories").iterdir()))[
        "action_day"
    ].to_pylist() == [date(2019, 6, 1)]


def test_incremental_session_load_does_not_scan_existing_data(
    spark, odd_shop, tmp_path, monkeypatch
):
    table = IncrementalTable(spark, str(tmp_path), SESSIONS)
    raw_df = read_table(spark, odd_shop, ACTIONS)
    monkeypatch.setattr(KeyedTable, "_scan", None)
    table.merge_loads(
        raw_df,
        (date(2019, 6, 1), date(2019, 6, 9)),
        (date(2019, 6, 10), date(2019, 6, 23)),
    )
    assert table.merged_ranges() == [(date(2019, 6, 1), date(2019, 6, 23))]
