"""Exact Jaccard similarity self-join that avoids collecting a set into a single row."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from shoptrail.operators.joins import join_in_blocks, skewed_join
from shoptrail.workspace import materialize_as_parquet

# Number of prefix (least frequent) items that two sets must share before they are compared in full.
MIN_PREFIX_OVERLAP = 2
# Approximate number of owners per block in the block joins.
OWNERS_PER_BLOCK = 128


def _select_prefix_items(
    set_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Select each set's least frequent items for prefix filtering.

    The prefix is long enough to contain `MIN_PREFIX_OVERLAP` items of any similar set, provided they share that many.
    Adds the set's `size` and `rarer`, the number of its items that have fewer owners than the current item. Both are
    computed per distinct item frequency, since even a very large set has few distinct frequencies.
    """
    item_frequencies = set_items.groupBy("item").agg(expr("count(*) AS owners"))
    items_with_frequency = skewed_join(set_items, item_frequencies, ["item"])
    owner_window = Window.partitionBy("owner")
    frequency_buckets = (
        items_with_frequency.groupBy("owner", "owners")
        .count()
        .select(
            "owner",
            "owners",
            F.sum("count").over(owner_window).alias("size"),
            (F.sum("count").over(owner_window.orderBy("owners")) - col("count")).alias(
                "rarer"
            ),
        )
    )
    in_prefix = f"(size - rarer + {MIN_PREFIX_OVERLAP - 1}) * {threshold.denominator} >= size * {threshold.numerator}"
    prefix_buckets = frequency_buckets.filter(
        f"size >= {min_size} AND owners > 1 AND {in_prefix}"
    )
    return items_with_frequency.join(prefix_buckets, ["owner", "owners"]).drop("owners")


def _block_count(owner_count_col: str) -> Column:
    return ceil(col(owner_count_col) / OWNERS_PER_BLOCK)


def _group_identical_sets(set_items: DataFrame, min_size: int) -> DataFrame:
    """Return each `owner` with its set `size`, and the minimum (`first`) and count (`clones`) of that set's owners."""
    digests = [
        expr(f"bit_xor(xxhash64({salt}, item)) AS digest_{salt}") for salt in (0, 1)
    ]
    sets = materialize_as_parquet(
        set_items.groupBy("owner")
        .agg(expr("count(*) AS size"), *digests)
        .filter(f"size >= {min_size}")
    )
    set_keys = ["size", "digest_0", "digest_1"]
    distinct_sets = sets.groupBy(set_keys).agg(
        expr("min(owner) AS first"), expr("count(*) AS clones")
    )
    return materialize_as_parquet(
        skewed_join(sets, distinct_sets, set_keys).select(
            "owner", "size", "first", "clones"
        )
    )


def _similar_distinct_sets(
    set_items: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return owner pairs (`large`, `small`) with similar sets, plus their `shared` item count and `similarity`."""
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap_expr: str) -> str:
        return f"({overlap_expr}) * {numerator + denominator} >= (large_size + small_size) * {numerator}"

    prefixes = materialize_as_parquet(
        _select_prefix_items(set_items, threshold, min_size)
    )
    owner_counts = (
        prefixes.groupBy("item").agg(expr("count(*) AS holders")).filter("holders > 1")
    )
    prefixes = skewed_join(prefixes, owner_counts, ["item"]).withColumn(
        "reach", expr(f"size - rarer + {MIN_PREFIX_OVERLAP - 1}")
    )
    small_prefixes = prefixes.filter(
        f"reach * {numerator + denominator} >= 2 * size * {numerator}"
    )
    candidates = (
        join_in_blocks(
            prefixes,
            small_prefixes,
            ["item"],
            "owner",
            _block_count("holders"),
            _block_count("holders"),
        )
        .selectExpr(
            "*",
            "a.owner AS large",
            "b.owner AS small",
            "a.size AS large_size",
            "b.size AS small_size",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(meets_threshold("least(small_size, a.reach, b.reach)"))
        .groupBy("large", "small", "large_size", "small_size")
        .count()
        .filter(f"count >= {MIN_PREFIX_OVERLAP} OR {meets_threshold('count')}")
        .drop("count")
    )
    verified = (
        skewed_join(
            candidates, set_items.selectExpr("owner AS small", "item"), ["small"]
        )
        .join(
            set_items.selectExpr("owner AS large", "item"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(expr("count(*) AS shared"))
        .filter(meets_threshold("shared"))
    )
    return verified.selectExpr(
        "large",
        "small",
        "shared",
        "shared / (large_size + small_size - shared) AS similarity",
    )


def similar_sets(
    set_items: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return owner pairs `a` < `b` that meet `min_similarity`, with their `shared` item count and `similarity`.

    `set_items` has one row per `owner` and `item`. Identical sets are deduplicated before the search. Similar sets
    must share some of their least frequent items, so candidates are generated from those alone (prefix filtering).
    This excludes frequent items, which would turn the candidate join into a near cross join.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"the similarity must lie above 0 and at most at 1, got {min_similarity}"
        )
    set_items = materialize_as_parquet(set_items)
    owners = _group_identical_sets(set_items, min_size)
    representatives = owners.filter("owner = first")
    distinct_set_items = materialize_as_parquet(
        set_items.join(representatives, "owner", "left_semi")
    )
    matches = _similar_distinct_sets(
        distinct_set_items, Fraction(str(min_similarity)).limit_denominator(), min_size
    )
    matches = matches.union(
        representatives.filter("clones > 1").selectExpr("first", "first", "size", "1D")
    )
    for side in ("large", "small"):
        matches = skewed_join(
            matches,
            representatives.selectExpr(f"first AS {side}", f"clones AS {side}_clones"),
            [side],
        )

    matches = materialize_as_parquet(matches)
    left, right = (
        matches.join(owners.selectExpr(f"first AS {side}", "owner"), side)
        for side in ("large", "small")
    )
    pairs = join_in_blocks(
        left,
        right,
        ["large", "small"],
        "owner",
        _block_count("large_clones"),
        _block_count("small_clones"),
    )
    return pairs.filter("large != small OR a.owner < b.owner").selectExpr(
        "least(a.owner, b.owner) AS a",
        "greatest(a.owner, b.owner) AS b",
        "a.shared",
        "a.similarity",
    )
