"""Ranking operators that avoid sorting an entire group in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number

from shoptrail.workspace import materialize_as_parquet


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1. `order_by` should break all ties.

    Spark applies the limit before the shuffle, so each task emits at most `limit` rows even for a very large group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {limit}").withColumn(
        rank_col, expr(f"bigint({rank_col})")
    )


def top_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows, with `rank` starting at 1. Only those rows reach the single-partition window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        "rank", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def rank_all(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global `rank` starting at 1, using a distributed sort and cumulative per-partition offsets."""
    id_exprs = [
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS rank",
    ]
    sorted_df = materialize_as_parquet(df.orderBy(*order_by).selectExpr("*", *id_exprs))
    partition_stats = sorted_df.groupBy("_part").agg(
        expr("min(rank) AS first"), expr("count(*) AS size")
    )
    offsets = partition_stats.selectExpr(
        "_part", "sum(size) OVER (ORDER BY _part) - size - first + 1 AS _shift"
    )
    ranked = sorted_df.join(broadcast(offsets), "_part").withColumn(
        "rank", expr("rank + _shift")
    )
    return ranked.drop("_part", "_shift")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    shard_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Number each group's rows from 1, ordered by `shard_cols` and then `order_by`; adds `number` and `group_size`.

    Each shard is sorted independently and offset by the total size of the preceding shards. Use many small shards.
    """
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        df.groupBy(*group_cols, *shard_cols)
        .agg(expr("count(*) AS _size"))
        .select(
            *group_cols,
            *shard_cols,
            F.sum("_size").over(group_window).alias("group_size"),
            (
                F.sum("_size").over(group_window.orderBy(*shard_cols)) - col("_size")
            ).alias("number"),
        )
    )
    shard_row_number = row_number().over(
        Window.partitionBy(*group_cols, *shard_cols).orderBy(*order_by)
    )
    return df.join(offsets, [*group_cols, *shard_cols]).withColumn(
        "number", col("number") + shard_row_number
    )
