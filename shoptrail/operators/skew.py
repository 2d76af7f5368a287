"""Hot key detection and size-aware repartitioning for skewed data."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from shoptrail.session import get_shuffle_partitions

# A key is hot if its row count exceeds both a quarter of an average partition and MIN_HOT_ROWS.
HOT_KEYS_PER_PARTITION = 4
MIN_HOT_ROWS = 5000
PROBE_FRACTION = 0.01
# Target rows per task, reduced if their in-memory size is known to exceed BYTES_PER_TASK.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 40_000_000
FIELD_BYTES = 8


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a flat row's in-memory size: a fixed width per field plus the length of string and binary values."""
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(byte_lengths, lit(FIELD_BYTES * len(rows.columns)).cast("bigint"))


def _estimate_key_stats(
    rows: DataFrame, key: Column, size: Column
) -> tuple[list, int, int]:
    """Estimate the hot values of `key`, and the count and total `size` of rows with a non-null key."""
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sample = (
        rows.select(key.alias("key"), size.alias("size"))
        .dropna(subset="key")
        .sample(PROBE_FRACTION, seed=0)
    )
    # The rollup adds the grand total under a null key, so one query returns both the total and the top keys.
    counts = sample.rollup("key").agg(expr("count(*) AS count"), F.sum("size"))
    top_keys = {
        value: totals
        for value, *totals in counts.orderBy(desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    }
    sample_count, sample_bytes = top_keys.pop(None, (0, 0))
    hot_threshold = max(sample_count / max_hot_keys, MIN_HOT_ROWS * PROBE_FRACTION)
    hot_keys = [
        value for value, (count, _) in top_keys.items() if count > hot_threshold
    ]
    return (
        hot_keys,
        round(sample_count / PROBE_FRACTION),
        round(sample_bytes / PROBE_FRACTION),
    )


def estimate_key_stats(rows: DataFrame, key: str) -> tuple[list, int]:
    """Estimate a column's hot keys and non-null row count."""
    return _estimate_key_stats(rows, col(key), lit(0))[:2]


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return a column's non-null hot keys. By definition, there are at most four per shuffle partition.

    They are estimated from a sample of that column. Use them only to choose an execution strategy, never to decide
    which rows are included.
    """
    return estimate_key_stats(rows, key)[0]


def _tasks_needed(count: int, size: int) -> int:
    return math.ceil(max(count / ROWS_PER_TASK, size / BYTES_PER_TASK, 1))


class GroupStats:
    """Exact group sizes for a low-cardinality `column`, such as the date. The constructor scans `rows` once.

    `sizes` holds each group's `row_count` and its dedicated range of `_tasks` partitions starting at `_first_task`.
    """

    def __init__(self, rows: DataFrame, column: str):
        aggregates = expr("count(*) AS row_count"), F.sum(
            _estimate_row_bytes(rows)
        ).alias("row_bytes")
        sizes = rows.groupBy(column).agg(*aggregates).toArrow()
        row_counts = sizes["row_count"].to_pylist()
        byte_sizes = sizes["row_bytes"].to_pylist()
        task_counts = list(map(_tasks_needed, row_counts, byte_sizes))
        *task_offsets, total_tasks = accumulate(task_counts, initial=0)
        sizes = sizes.append_column("_tasks", pa.array(task_counts, pa.int32()))
        sizes = sizes.append_column("_first_task", pa.array(task_offsets, pa.int32()))
        self.column = column
        self.sizes = rows.sparkSession.createDataFrame(sizes)
        self.tasks = max(total_tasks, 1)
        self.full_task_bytes = sum(byte_sizes) / _tasks_needed(
            sum(row_counts), sum(byte_sizes)
        )


def repartition_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    count: int,
    size: int = 0,
    group_stats: GroupStats | None = None,
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated row `count` and total `size` in bytes.

    Adaptive query execution (AQE) never adds partitions for an aggregation and coalesces them by compressed size, so
    it is only allowed to coalesce when all rows fit in one task.

    With `group_stats`, each group gets dedicated partitions, and each row's partition ID is added as `_task`.
    """
    if group_stats:
        with_task_ranges = rows.join(
            broadcast(group_stats.sizes.drop("row_count", "row_bytes")),
            group_stats.column,
            "left",
        )
        partition_id = col("_first_task") + pmod(xxhash64(*keys), "_tasks").cast("int")
        return with_task_ranges.select(
            *rows.columns, partition_id.alias("_task")
        ).repartitionById(group_stats.tasks, "_task")
    num_partitions = _tasks_needed(count, size)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, get_shuffle_partitions(rows.sparkSession)), *keys
    )


def _sum_copies_sorted(rows: DataFrame, sort_col: str) -> DataFrame:
    """Deduplicate rows, summing their `copies`, and leave each partition sorted by `sort_col`.

    A write partitioned by that column reuses the sort. After a groupBy, it would have to sort and buffer them again.
    """
    # Put numeric columns before strings because they are faster to compare.
    other_fields = sorted(
        rows.drop(sort_col, "copies").dtypes, key=lambda field: field[1] == "string"
    )
    dedup_window = Window.partitionBy(
        sort_col, *[name for name, _ in other_fields]
    ).orderBy(sort_col)
    numbered = rows.withColumns(
        {
            "_copy": row_number().over(dedup_window),
            "copies": F.sum("copies").over(dedup_window),
        }
    )
    return numbered.filter("_copy = 1").drop("_copy")


def count_copies(rows: DataFrame, group_stats: GroupStats | None = None) -> DataFrame:
    """Return each distinct row with its count as `copies`. Meant for mostly unique data; scans `rows` more than once.

    A plain groupBy would buffer each task's entire input for a partial aggregation that saves nothing. Only hot rows
    are pre-aggregated, so their duplicates are not all shuffled to one task. The rest are repartitioned first.

    With `group_stats`, each output partition holds a single group and is sorted by the group column, so a write
    partitioned by that column needs no further shuffle or sort.
    """
    row_hash = xxhash64(*rows.columns)
    hot_hashes, count, size = _estimate_key_stats(
        rows, row_hash, _estimate_row_bytes(rows)
    )

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(rows.columns).agg(expr("count(*) AS copies"))

    is_hot = row_hash.isin(hot_hashes)
    if group_stats:
        weighted = (
            rows.filter(~is_hot)
            .selectExpr("*", "1L AS copies")
            .unionByName(count_duplicates(rows.filter(is_hot)))
        )
        return _sum_copies_sorted(
            repartition_by_size(weighted, rows.columns, count, size, group_stats),
            group_stats.column,
        ).drop("_task")
    if not hot_hashes:
        return count_duplicates(repartition_by_size(rows, rows.columns, count, size))
    non_hot_rows = repartition_by_size(rows.filter(~is_hot), rows.columns, count, size)
    return count_duplicates(non_hot_rows).unionByName(
        count_duplicates(rows.filter(is_hot))
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions before a step that is expensive for its input size.

    AQE sizes partitions by input bytes and would otherwise coalesce these rows into a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns)
