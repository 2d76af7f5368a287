import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.sinks import journal, keyed_table
from shoptrail.sinks.daily_files import EventLog
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.folders import exists, list_folder
from tests.support import rows

COUNTS = TableSpec("counts", "item int, total bigint", ("item",))
DAILY = TableSpec("daily", "day date, total bigint", ("day",))


def make_counts_df(spark, pairs):
    return spark.sql(
        f"VALUES {', '.join(f'({item}, {total}L)' for item, total in pairs)} AS pairs(item, total)"
    )


def days(spark, *epoch_days, total=1):
    return make_counts_df(spark, [(day, total) for day in epoch_days]).selectExpr(
        "date_from_unix_date(item) AS day", "total"
    )


def get_input_folders(df):
    return {Path(file).parents[1].name for file in df.inputFiles()}


def test_unwritten_table_is_empty(spark, tmp_path):
    stored_df = KeyedTable(spark, str(tmp_path), COUNTS).read()
    assert stored_df.dtypes == [("item", "int"), ("total", "bigint")]
    assert stored_df.isEmpty()


def test_upsert_and_overwrite_match_dict_semantics_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sinks.keyed_table.WRITES_PER_MERGE", 2)
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), COUNTS),
        {},
        random.Random(1),
    )
    for version in range(1, 15):
        updates = dict.fromkeys(rng.sample(range(12), 4), version)
        deletes = dict.fromkeys(rng.sample(range(12), 2), 0)
        if version == 9:
            table.overwrite(make_counts_df(spark, updates.items()))
            expected = updates
        else:
            table.upsert(
                make_counts_df(spark, updates.items()),
                replacing=make_counts_df(spark, deletes.items()),
            )
            expected = {
                item: total for item, total in expected.items() if item not in deletes
            } | updates
        assert rows(KeyedTable(spark, str(tmp_path), COUNTS).read()) == sorted(
            expected.items()
        )

    active = get_input_folders(table.read())
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert len(active) <= 3 and len(superseded) == 11 and not active & superseded


def test_accumulate_is_idempotent_per_commit_id(spark, tmp_path):
    first_commit = ("a", [(1, 5), (2, 1)])
    second_commit = ("b", [(1, 2), (3, 4)])
    for commit_id, pairs in [first_commit, first_commit, second_commit, second_commit]:
        KeyedTable(spark, str(tmp_path), COUNTS).accumulate(
            make_counts_df(spark, pairs), commit_id
        )
    assert rows(KeyedTable(spark, str(tmp_path), COUNTS).read()) == [
        (1, 7),
        (2, 1),
        (3, 4),
    ]


def test_replayed_batch_reads_prior_snapshot_and_partial_aggregates_are_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sinks.keyed_table.WRITES_PER_MERGE", 3)
    table = KeyedTable(
        spark,
        str(tmp_path),
        TableSpec("sums", COUNTS.columns, COUNTS.key, ("sum(total) AS total",)),
    )
    for commit_id in "abbcd":
        table.upsert(make_counts_df(spark, [(1, 1)]), commit_id=commit_id)
    assert rows(table.read()) == rows(table.read(before="e")) == [(1, 4)]
    assert rows(table.read(before="d")) == [(1, 3)]


def test_uncommitted_files_are_ignored(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), COUNTS)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(journal, "publish", None)
        table.accumulate(make_counts_df(spark, [(1, 99)]), "batch-0")
    assert list(tmp_path.rglob("*.parquet")) and table.read().isEmpty()
    table.accumulate(make_counts_df(spark, [(1, 5)]), "batch-0")
    assert rows(table.read()) == [(1, 5)]


def test_write_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), COUNTS)
    table.upsert(make_counts_df(spark, [(1, 5)]))
    manifest_dir = Path(table.path, "_manifests")
    manifest = json.loads((manifest_dir / f"{1:010d}.json").read_text())
    for version in range(2, 20_001):
        (manifest_dir / f"{version:010d}.json").write_text(
            json.dumps(manifest | {"commit_id": f"batch-{version}"})
        )

    checked_paths, listed_paths = [], []
    monkeypatch.setattr(
        journal,
        "exists",
        lambda _, path: checked_paths.append(path) or exists(spark, path),
    )
    monkeypatch.setattr(
        keyed_table,
        "list_folder",
        lambda _, path: listed_paths.append(path) or list_folder(spark, path),
    )
    reopened = KeyedTable(spark, str(tmp_path), COUNTS)
    for commit_id in ("batch-20000", "batch-20001"):
        reopened.accumulate(make_counts_df(spark, [(1, 1)]), commit_id)
    assert rows(reopened.read()) == [(1, 6)]
    assert len(checked_paths) < 60 and [
        Path(path).name[:11] for path in listed_paths
    ] == ["v0000020001"]


def test_unaffected_date_partitions_are_not_read_or_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sinks.keyed_table.WRITES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), DAILY)
    table.upsert(days(spark, -1, 0, 30))
    old_files = table.read(days=[-1, 0]).inputFiles()
    for batch in range(7):
        table.accumulate(days(spark, 30), f"batch-{batch}")
    assert sorted(table.read(days=[-1, 0]).inputFiles()) == sorted(old_files)
    assert len(table.read(among=days(spark, 30)).inputFiles()) == 1
    assert rows(table.read()) == [
        (date(1969, 12, 31), 1),
        (date(1970, 1, 1), 1),
        (date(1970, 1, 31), 8),
    ]


def test_event_log_append_writes_only_new_rows_and_is_idempotent(spark, tmp_path):
    log = EventLog(spark, str(tmp_path / "log"), "ts timestamp", "ts")
    assert log.read().isEmpty()
    for batch in (*range(16), 3):
        log.append(
            spark.range(3, numPartitions=1).selectExpr(
                "timestamp_seconds(id * 50000) AS ts"
            ),
            f"../{batch}",
        )
    assert pq.read_table(tmp_path / "log" / "commit=..%2F15").num_rows == 3
    assert rows(log.read().groupBy("day").count()) == [
        (date(1970, 1, 1), 32),
        (date(1970, 1, 2), 16),
    ]
