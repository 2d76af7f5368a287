"""Repeated substring detection with a generalized suffix array, built by distributed prefix doubling.

The input has one row per symbol: `symbol`, its position `at`, the `size` of its sequence and the suffix length
`remaining`. Positions are globally unique and consecutive within a sequence. Suffixes do not cross sequence
boundaries. *Earlier* means at a smaller position.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.ranking import rank_all
from shoptrail.workspace import materialize_as_parquet

BLOCK_SUFFIXES = 20_000


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def rank_prefixes(symbols: DataFrame) -> DataFrame:
    """Return `at`, `remaining` and `ranks`, where `ranks[k]` is the rank of the suffix's first 2 ** k symbols.

    The last rank covers the whole suffix, so sorting by `ranks` sorts the suffixes. Each pass ranks the distinct
    pairs of adjacent prefixes, so a frequent pair is sorted only once and adaptive query execution handles its skew
    in the join. Fully ranked sequences are excluded from later passes.
    """
    max_length = symbols.agg(F.max("size")).first()[0] or 1
    suffixes = symbols.selectExpr("at", "remaining", "size", "array(symbol) AS ranks")
    finished = []
    for span in (1 << level for level in range((max_length - 1).bit_length())):
        lead_expr = (
            f"lead(ranks, {span}) OVER (PARTITION BY at + remaining ORDER BY at)"
        )
        paired = materialize_as_parquet(
            suffixes.selectExpr(
                "*", f"concat(slice(ranks, -1, 1), {lead_expr}) AS pair"
            )
        )
        active = paired.filter(f"remaining > {span}")
        complete = paired.filter(f"remaining <= {span}").drop("pair")
        ranks = (
            active.select("pair")
            .distinct()
            .orderBy("pair")
            .withColumn("rank", monotonically_increasing_id())
        )
        extended = active.join(materialize_as_parquet(ranks), "pair").withColumn(
            "ranks", expr("array_append(ranks, rank)")
        )
        finished.append(complete.filter(f"size <= {span}"))
        suffixes = complete.filter(f"size > {span}").unionByName(
            extended.drop("pair", "rank")
        )
    return materialize_as_parquet(_union([*finished, suffixes]).drop("size"))


def suffix_array(ranked: DataFrame) -> DataFrame:
    """Assign each distinct suffix a zero-based `slot` in sort order, keeping its earliest occurrence."""
    distinct_df = ranked.groupBy("ranks").agg(
        expr("min(at) AS at"), expr("min(remaining) AS remaining")
    )
    return rank_all(distinct_df, ["ranks"]).selectExpr(
        "rank - 1 AS slot", "at", "remaining", "ranks"
    )


def compute_lcp(suffixes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return `slot`, `at`, `remaining`, the first `symbol` and `lcp` (common prefix length with the previous slot).

    Each pass advances both suffixes by the longest prefix with matching ranks, then looks up the ranks at the new
    positions. This takes one pass per set bit of the LCP, and most pairs finish after the first.
    """
    previous = suffixes.selectExpr(
        "slot + 1 AS slot",
        "at AS other_at",
        "remaining AS most",
        "ranks AS other_ranks",
    )
    pairs = suffixes.join(previous, "slot", "left").withColumns(
        {
            "symbol": expr("ranks[0]"),
            "lcp": lit(0),
            "most": expr("least(remaining, coalesce(most, 0))"),
        }
    )
    matching_levels = "size(filter(zip_with(ranks, coalesce(other_ranks, array()), (a, b) -> a = b), same -> same))"
    finished = []
    while True:
        advanced = pairs.withColumn("levels", expr(matching_levels)).drop(
            "ranks", "other_ranks"
        )
        advanced = materialize_as_parquet(
            advanced.withColumn(
                "lcp", expr("least(lcp + shiftleft(1L, levels) div 2, most)")
            )
        )
        can_extend = expr("levels > 1 AND lcp < most")
        finished.append(
            advanced.filter(~can_extend).select(
                "slot", "at", "remaining", "symbol", "lcp"
            )
        )
        pairs = advanced.filter(can_extend)
        if not (num_pairs := pairs.count()):
            return _union(finished)
        for side in ("", "other_"):
            ranks_by_position = ranked.selectExpr(
                "at AS there", f"ranks AS {side}ranks"
            )
            keyed_pairs = pairs.withColumn("there", expr(f"{side}at + lcp"))
            pairs = skewed_join(
                ranks_by_position, keyed_pairs, ["there"], lookup_rows=num_pairs
            ).drop("there")


def _lcp_with_earlier_suffix(positions: np.ndarray, lcp: np.ndarray) -> list[int]:
    """For each suffix in sort order, return its LCP with the nearest preceding suffix that has a smaller position."""
    stack, lengths = [], []
    for position, min_lcp in zip(positions.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        lengths.append(min_lcp if stack else 0)
        stack.append((position, min_lcp))
    return lengths


def _repeats_in_block(block: pa.Table) -> pa.Table:
    """Set each suffix's `repeat` to the depth of its deepest LCP interval that has an earlier suffix in the block.

    A suffix is `open` if it is the earliest in a deeper interval that reaches a block boundary, or is last in the
    block. For these, `lcp` is recomputed against the previous open suffix, so that they form a reduced suffix array.
    """
    block = block.select(["slot", "at", "remaining", "symbol", "lcp"]).sort_by("slot")
    positions = block["at"].to_numpy()
    lcp = block["lcp"].to_numpy()
    backward_lcp = np.append(lcp[1:], block["remaining"][-1].as_py())[::-1]
    repeat = np.maximum(
        _lcp_with_earlier_suffix(positions, lcp),
        _lcp_with_earlier_suffix(positions[::-1], backward_lcp)[::-1],
    )
    is_open = (
        np.maximum(
            np.minimum.accumulate(lcp), np.minimum.accumulate(backward_lcp)[::-1]
        )
        > repeat
    )
    is_open[-1] = True
    reduced_lcp = lcp.copy()
    reduced_lcp[is_open] = np.minimum.reduceat(lcp, np.flatnonzero(np.roll(is_open, 1)))
    return pa.table(
        [*block.columns[:-1], reduced_lcp, repeat, is_open],
        [*block.column_names, "repeat", "open"],
    )


def longest_repeats(
    symbols: DataFrame, block_suffixes: int = BLOCK_SUFFIXES
) -> DataFrame:
    """Return `at` and `repeat`, the length of the longest substring starting there that also occurs earlier.

    LCP intervals are resolved per block of the suffix array. Only the few suffixes whose intervals cross a block
    boundary are regrouped for a second pass, so no task holds the entire interval of a frequent symbol.
    """
    prepare_workers(symbols.sparkSession)
    ranked = rank_prefixes(symbols)
    entries = compute_lcp(suffix_array(ranked), ranked).withColumn(
        "block", expr(f"slot div {block_suffixes}")
    )
    schema = "slot long, at long, remaining long, symbol long, lcp long, repeat long, open boolean"
    block_repeats = materialize_as_parquet(
        entries.groupBy("block").applyInArrow(_repeats_in_block, schema)
    )
    cross_block_repeats = (
        block_repeats.filter("open")
        .groupBy("symbol")
        .applyInArrow(_repeats_in_block, schema)
    )
    first_occurrences = (
        block_repeats.filter("NOT open")
        .unionByName(cross_block_repeats)
        .select("at", "repeat")
    )
    # Any later occurrence of a suffix is a full repeat of its first occurrence.
    return ranked.join(first_occurrences, "at", "left").selectExpr(
        "at", "coalesce(repeat, remaining) AS repeat"
    )
