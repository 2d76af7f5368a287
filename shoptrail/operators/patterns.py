"""Frequent itemset and sequential pattern mining. A pattern must meet both a minimum count and a minimum support."""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, pandas_udf, size

from shoptrail.operators.joins import skewed_join
from shoptrail.operators.skew import repartition_evenly
from shoptrail.operators.timelines import Timelines
from shoptrail.workspace import checkpoint_df, checkpoint_with_metrics

# Sequences up to this length are cheaper to mine directly than to compact first.
SHORT_SEQUENCE = 50_000
SLICES_PER_MERGE = 128


def _required_count(total: int, min_count: int, min_support: float) -> int:
    return max(min_count, math.ceil(Fraction(str(min_support)) * total), 1)


def frequent_sets(baskets: DataFrame, min_count: int, min_support: float) -> DataFrame:
    """Find frequent itemsets in arrays of distinct `items`; returns `items` (sorted), `freq` and `support`."""
    baskets, (total,) = checkpoint_with_metrics(baskets.select("items"), "count(*)")
    min_freq = _required_count(total, min_count, min_support)
    if min_freq > total:
        return baskets.selectExpr("items", "0L AS freq", "0D AS support").limit(0)
    # FP-growth rounds minSupport * total up to a count, so subtract 0.5 to guard against floating-point error.
    itemsets = FPGrowth(minSupport=(min_freq - 0.5) / total).fit(baskets).freqItemsets
    return itemsets.selectExpr(
        "sort_array(items) AS items", "freq", f"freq / {total} AS support"
    )


def frequent_sequences(
    sequences: DataFrame, max_length: int, min_count: int, min_support: float
) -> DataFrame:
    """Find frequent subsequences, gaps allowed, in arrays of `items`; returns `items`, `freq` and `support`.

    As in PrefixSpan (Pei et al., 2001), a frequent prefix is extended with items from the suffix (`rest`) after its
    first match. MLlib's version collects all suffixes of a prefix in one task, which causes skew because half of all
    visits begin with the home page. This version shuffles only the counts and leaves the sequences in their partitions.
    """
    deduplicated = repartition_evenly(
        sequences.groupBy("items").agg(expr("count(*) AS weight"))
    )
    deduplicated, (total, max_input_length) = checkpoint_with_metrics(
        deduplicated, "coalesce(sum(weight), 0)", "max(size(items))"
    )
    min_freq = _required_count(total, min_count, min_support)
    if total and max_input_length > SHORT_SEQUENCE:
        is_long = size("items") > SHORT_SEQUENCE
        compacted = checkpoint_df(
            deduplicated.where(is_long).withColumn(
                "items", compact_sequence("items", max_length)
            )
        )
        deduplicated = compacted.union(deduplicated.where(~is_long))

    suffixes = deduplicated.selectExpr("0L AS prefix", "items AS rest", "weight")
    levels = [
        sequences.sparkSession.sql(
            "SELECT 0L AS id, cast(array() AS array<bigint>) AS items"
        )
    ]
    for _ in range(max_length):
        extensions = suffixes.selectExpr("*", "explode(array_distinct(rest)) AS item")
        counts = (
            extensions.groupBy("prefix", "item")
            .agg(expr("sum(weight) AS freq"))
            .where(f"freq >= {min_freq}")
        )
        frequent, (num_frequent,) = checkpoint_with_metrics(
            counts.withColumn("id", monotonically_increasing_id()), "count(*)"
        )
        extended = frequent.join(
            levels[-1].selectExpr("id AS prefix", "items"), "prefix"
        )
        levels.append(
            extended.selectExpr("id", "array_append(items, item) AS items", "freq")
        )
        matched = skewed_join(
            extensions, frequent, ["prefix", "item"], lookup_rows=num_frequent
        )
        suffix_expr = "slice(rest, int(array_position(rest, item)) + 1, size(rest))"
        suffixes = matched.selectExpr(
            "id AS prefix", f"{suffix_expr} AS rest", "weight"
        )
    return reduce(DataFrame.union, levels[1:]).selectExpr(
        "items", "freq", f"try_divide(freq, {total}) AS support"
    )


def compact_sequence(items_col: str, max_length: int) -> Column:
    """Shorten an array of ids as far as possible while preserving its set of subsequences of up to `max_length` items.

    This follows Fleischer and Kufleitner (2018). Any subsequence can be matched greedily, and an element's cost is the
    length of the shortest subsequence whose greedy match ends on it. An element is needed only if its forward and
    backward costs fit in one subsequence. The output size is bounded by the number of distinct ids and `max_length`,
    regardless of the input length.
    """

    def scan_and_prune(
        steps: list[tuple[int, int]], alphabet_size: int
    ) -> list[tuple[int, int]]:
        """Filter (symbol, opposite-direction cost) pairs and return them reversed, with this direction's cost."""
        next_cost = np.ones(alphabet_size, dtype=int)
        retained = []
        for symbol, opposite_cost in steps:
            cost = next_cost.item(symbol)
            if cost + opposite_cost <= max_length + 1:
                np.minimum(next_cost, cost + 1, out=next_cost)
                next_cost[symbol] = cost + 1
                retained.append((symbol, cost))
        return retained[::-1]

    def compact(ids: np.ndarray) -> np.ndarray:
        alphabet, symbols = np.unique(ids, return_inverse=True)
        retained = scan_and_prune(
            scan_and_prune([(symbol, 1) for symbol in symbols.tolist()], len(alphabet)),
            len(alphabet),
        )
        return alphabet[[symbol for symbol, _ in retained]]

    @pandas_udf("array<bigint>")
    def compact_udf(arrays: pd.Series) -> pd.Series:
        return arrays.map(compact)

    return compact_udf(items_col)


def collect_sequences(
    steps: Timelines, position: str, item_col: str, max_length: int
) -> DataFrame:
    """Collect each group's ids into an `items` array, ordered by `position` and then by id.

    Hot groups are aggregated per slice, then per batch of slices, and compacted at both levels. No task has to process
    all of a group's steps, and the result still has exactly the same subsequences of up to `max_length` items.
    """
    collect_expr = (
        f"sort_array(collect_list(struct({position}, {item_col}))).{item_col} AS items"
    )
    merge_expr = (
        "flatten(sort_array(collect_list(struct(slice, items))).items) AS items"
    )

    def aggregate_items(df: DataFrame, agg_expr: str, *slice_exprs: str) -> DataFrame:
        return df.groupBy(*steps.group, *map(expr, slice_exprs)).agg(expr(agg_expr))

    def tree_aggregate_items(df: DataFrame) -> DataFrame:
        for agg_expr, slice_expr in [
            (collect_expr, "slice"),
            (merge_expr, f"floor(slice / {SLICES_PER_MERGE}) AS slice"),
        ]:
            df = aggregate_items(df, agg_expr, slice_expr).withColumn(
                "items", compact_sequence("items", max_length)
            )
        return aggregate_items(df, merge_expr)

    return steps.apply(
        lambda df: aggregate_items(df, collect_expr), tree_aggregate_items
    ).rows()
