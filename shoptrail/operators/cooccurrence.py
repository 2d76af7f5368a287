"""Frequently co-occurring pairs, such as products in one basket or accounts active on an ad in the same second."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from shoptrail.operators.joins import pair_in_blocks, skewed_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.workspace import checkpoint_df

# Groups with more members than this are handled separately to limit pair explosion.
LARGE_GROUP_THRESHOLD = 200
MAX_BLOCKS = 64


def _count_cooccurrences(memberships: DataFrame, block_size: int) -> DataFrame:
    num_blocks = expr(f"int(least(ceil(group_size / {block_size}), {MAX_BLOCKS}))")
    pairs = pair_in_blocks(memberships, ["group_id"], "member", num_blocks)
    return pairs.groupBy(expr("a.member AS a"), expr("b.member AS b")).agg(
        expr("sum(a.weight) AS shared")
    )


def _largest_groups_per_member(large_groups: DataFrame, min_shared: int) -> DataFrame:
    """Return each member's largest groups while their cumulative weight stays below `min_shared`."""
    largest = top_per_group(
        large_groups, ["member"], [desc("group_size"), "group_id"], min_shared - 1
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("member").orderBy("rank")
    )
    return (
        largest.withColumn("so_far", cumulative_weight)
        .filter(f"so_far < {min_shared}")
        .select("member", "group_id", "weight")
    )


def frequent_pairs(
    memberships: DataFrame, min_shared: int, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return member pairs `a` < `b` where `shared`, the total weight of their common groups, is at least `min_shared`.

    `memberships` has one row per `group_id` and `member`, with the group's `weight` and `group_size`. It is read
    several times, so it should be cheap to compute.

    Prefix filtering gives an exact result without generating every pair in a large group. Each member's largest
    groups are pruned as long as their total weight stays below `min_shared`. Every frequent pair therefore still
    co-occurs in a smaller group, and only those candidate pairs are looked up in the pruned groups.
    """
    small_groups = memberships.filter(f"group_size BETWEEN 2 AND {size_threshold}")
    large_groups = memberships.filter(f"group_size > {size_threshold}")
    if large_groups.isEmpty():
        return _count_cooccurrences(small_groups, size_threshold).filter(
            f"shared >= {min_shared}"
        )

    pruned = checkpoint_df(_largest_groups_per_member(large_groups, min_shared))
    candidate_pairs = checkpoint_df(
        _count_cooccurrences(
            small_groups.unionByName(
                large_groups.join(pruned, ["member", "group_id"], "left_anti")
            ),
            size_threshold,
        )
    )
    symmetric_pairs = candidate_pairs.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (member, partner)"
    )
    pruned_cooccurrences = (
        skewed_join(symmetric_pairs, pruned, ["member"])
        .join(
            large_groups.selectExpr("group_id", "member AS partner"),
            ["group_id", "partner"],
            "left_semi",
        )
        .selectExpr("a", "b", "group_id", "weight AS shared")
        .distinct()
        .drop("group_id")
    )
    totals = (
        candidate_pairs.unionByName(pruned_cooccurrences)
        .groupBy("a", "b")
        .agg(expr("sum(shared) AS shared"))
    )
    return totals.filter(f"shared >= {min_shared}")
