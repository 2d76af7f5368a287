"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptrail.operators.skew import repartition_by_size, estimate_key_stats
from shoptrail.session import get_shuffle_partitions

# Maximum rows to broadcast. With a few numeric columns, this amounts to tens of megabytes.
BROADCAST_ROWS = 500_000


def _join(df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on column names, preserving the column order of `df` instead of moving the join keys to the front."""
    joined = df.join(lookup, list(on), how)
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def skewed_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a DataFrame that may have hot keys with a lookup table that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small enough, and otherwise splits skewed partitions.
    It skips the split when the lookup is already partitioned, as after an aggregation, or when the next step would
    reuse the join's partitioning. Rebalancing avoids the first case, and joining on a copy of the key the second.

    Pass `lookup_rows` if the lookup is narrow and its row count is known, so a small one is broadcast with no shuffle.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return _join(df, broadcast(lookup), on, how)
    key_aliases = {name: f"_join_{name}" for name in on}
    left = df.selectExpr(
        "*", *[f"{name} AS {alias}" for name, alias in key_aliases.items()]
    )
    right = lookup.withColumnsRenamed(key_aliases).hint("rebalance")
    return left.join(right, list(key_aliases.values()), how).drop(*key_aliases.values())


def split_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Join `df`, which may have many duplicate rows, with a lookup of one row per key. Reads `df` more than once.

    Duplicates compress so well that AQE, which measures bytes, misses the skew. Hot keys are therefore detected up
    front, and only their lookup rows are broadcast, so the matching rows of `df` are not shuffled. The remaining rows
    are joined with a partition count based on the row count. Use `weight` to count each wide row as several rows.
    """
    key_hash = xxhash64(*on)
    hot_hashes, row_count = estimate_key_stats(
        df.select(key_hash.alias("fingerprint")), "fingerprint"
    )
    row_count *= weight

    def repartition_and_join(subset: DataFrame) -> DataFrame:
        # Repartition both sides; otherwise an already partitioned lookup would determine the number of tasks.
        return _join(
            repartition_by_size(subset, on, row_count),
            repartition_by_size(lookup, on, row_count),
            on,
            how,
        )

    if not hot_hashes:
        return repartition_and_join(df)
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = _join(df.filter(is_hot), broadcast(lookup.filter(is_hot)), on, how)
    return repartition_and_join(df.filter(~is_hot)).unionByName(hot_joined)


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    left_blocks: Column,
    right_blocks: Column,
) -> DataFrame:
    """Cross join `left` and `right` within each group, as structs `a` and `b`. Use it when all pairs are needed.

    Each side's members are hashed into blocks. The block counts should grow with the group size and must be available
    on both sides. Each pair of blocks gets its own join key. Both sides are explicitly repartitioned on those keys,
    because AQE sizes tasks by their input, which is tiny compared with the output.
    """
    block_counts = {"block_a": left_blocks, "block_b": right_blocks}

    def replicate_to_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_block = (
            pmod(xxhash64(member_col), block_counts[f"block_{side}"])
            .cast("int")
            .alias(f"block_{side}")
        )
        other_blocks = explode(
            sequence(lit(0), block_counts[f"block_{other_side}"].cast("int") - 1)
        ).alias(f"block_{other_side}")
        replicated = df.select(
            *group_cols, own_block, other_blocks, struct(*df.columns).alias(side)
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *group_cols, *block_counts
        )

    return (
        replicate_to_blocks(left, "a", "b")
        .join(
            replicate_to_blocks(right, "b", "a").hint("merge"),
            [*group_cols, *block_counts],
        )
        .drop(*block_counts)
    )


def pair_in_blocks(
    df: DataFrame, group_cols: Sequence[str], member_col: str, num_blocks: Column
) -> DataFrame:
    """Self-join each group using `join_in_blocks`, returning each pair once with the smaller `member_col` in `a`."""
    return join_in_blocks(
        df, df, group_cols, member_col, num_blocks, num_blocks
    ).filter(f"a.{member_col} < b.{member_col}")


def flag_followed(
    df: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    position: str,
    max_gap: int,
) -> DataFrame:
    """Add `followed`: whether `events` has a row with the same key and an integer `position` 0 to `max_gap` later.

    `events` is aggregated to its min and max position per bucket of width `max_gap`. These are enough to determine
    the flag, so each row joins to one summary row instead of every event in range.
    """
    bucket = f"floor(({position}) / {max(max_gap, 1)})"
    bucketed_positions = f"stack(2, {bucket}, {position}, NULL, {bucket} - 1, NULL, {position}) AS (_stretch, here, ahead)"
    summary = (
        events.selectExpr(*key_cols, bucketed_positions)
        .groupBy(*key_cols, "_stretch")
        .agg(expr("max(here) AS _last_here"), expr("min(ahead) AS _first_ahead"))
    )
    joined = split_join(
        df.selectExpr("*", f"{bucket} AS _stretch"),
        summary,
        [*key_cols, "_stretch"],
        "left",
    )
    is_followed = f"coalesce(_last_here >= {position} OR _first_ahead <= {position} + {max_gap}, false) AS followed"
    return joined.selectExpr(*df.columns, is_followed)
