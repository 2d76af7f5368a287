"""Test the generic operators against brute-force results, including their hot-key code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.operators.communities import find_communities
from shoptrail.operators.cooccurrence import frequent_pairs
from shoptrail.operators.graphs import breadth_first_search, connected_components
from shoptrail.operators.joins import flag_followed
from shoptrail.operators.patterns import compact_sequence
from shoptrail.operators.random_walks import page_rank, success_probability
from shoptrail.operators.similarity import similar_sets
from shoptrail.operators.skew import GroupStats, count_copies, find_hot_keys
from shoptrail.operators.timelines import SLICE_S, Timelines
from tests.support import rows


def make_df(spark, column_names, data):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*data)))))
    )


def test_find_hot_keys_returns_only_keys_that_overload_a_task(spark):
    keys_df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 1000 END AS key"
    )
    assert find_hot_keys(keys_df, "key") == [-1]
    assert find_hot_keys(keys_df.limit(3000), "key") == []


def test_duplicate_counts_are_exact_for_hot_and_regular_rows(
    spark, hot_groups, small_tasks
):
    data = (
        [("a", None)] * 900
        + [(None, "a"), ("a", ""), (None, None)] * 2
        + [(str(n), "b") for n in range(500)]
    )
    counts = count_copies(make_df(spark, "first second", data)).collect()
    assert len(counts) == 504 and {
        (first, second): count for first, second, count in counts
    } == Counter(data)


def test_duplicate_counts_are_exact_in_small_single_group_partitions(
    spark, hot_groups, small_tasks
):
    data = (
        [("a", None)] * 900
        + [(None, "a"), ("a", ""), (None, None)] * 2
        + [(str(n), "b") for n in range(500)]
    )
    df = make_df(spark, "first second", data)
    counts = (
        count_copies(df, GroupStats(df, "second"))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(counts) == 504 and {
        (row.first, row.second): row.copies for row in counts
    } == Counter(data)
    partition_sizes = Counter(row.task for row in counts)
    assert max(partition_sizes.values()) < 150 and len(partition_sizes) == len(
        {(row.task, row.second) for row in counts}
    )


def test_window_results_are_consistent_for_hot_and_regular_groups(spark, hot_groups):
    rng = random.Random(1)
    times = {
        group: sorted(
            rng.sample(range(-5 * SLICE_S, 40 * SLICE_S), 3 if group else 150)
        )
        for group in range(20)
    }
    timelines = Timelines.of(
        make_df(spark, "g t", [(g, t) for g, ts in times.items() for t in ts]), "g", "t"
    )
    assert timelines.hot.count() == 150

    windowed = timelines.with_group_min({"first": "t"}).with_earlier_max(
        "t", {"even": "if(t % 2 = 0, t, NULL)"}
    )
    actual_df = (
        windowed.with_following(["t"], ["t"], depth=3)
        .rows()
        .selectExpr("g", "t", "first", "even", "next_3.t AS third")
    )
    assert rows(actual_df) == [
        (
            g,
            t,
            ts[0],
            max((e for e in ts[:i] if e % 2 == 0), default=None),
            ts[i + 3] if i + 3 < len(ts) else None,
        )
        for g, ts in times.items()
        for i, t in enumerate(ts)
    ]


def test_flags_events_followed_within_time_window(spark, hot_groups):
    rng = random.Random(2)
    events, follow_ups = (
        [(rng.randrange(4), rng.randrange(-60, 60)) for _ in range(count)]
        for count in (300, 25)
    )
    events += [follow_ups[0], (9, 0)] * 100
    flagged_df = flag_followed(
        make_df(spark, "k t", events), make_df(spark, "k t", follow_ups), ["k"], "t", 10
    )
    assert rows(flagged_df) == sorted(
        (k, t, any(k == j and 0 <= u - t <= 10 for j, u in follow_ups))
        for k, t in events
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(3).sample(range(100, 10_000), 1200)
    edges = [*zip(chain, chain[1:]), *[(50, leaf) for leaf in range(20, 45)], (-7, -7)]
    expected = [
        (-7, -7),
        *[(node, 20) for node in (*range(20, 45), 50)],
        *[(node, min(chain)) for node in sorted(chain)],
    ]
    assert rows(connected_components(make_df(spark, "src dst", edges))) == expected


@pytest.mark.exhaustive
def test_connected_components_planning_scales_to_many_iterations(spark):
    chain_df = spark.range(50_000).selectExpr("id AS src", "id + 1 AS dst")
    assert rows(connected_components(chain_df).groupBy("label").count()) == [
        (0, 50_001)
    ]


def test_bfs_breaks_ties_by_smallest_predecessor(spark):
    edges_df = make_df(
        spark,
        "src dst",
        [(1, 9), (1, 3), (9, 4), (3, 4), (4, 1), (4, 0), (0, 9), (8, 1)],
    )
    assert rows(breadth_first_search(edges_df, 1)) == [
        (0, 3, 4),
        (1, 0, None),
        (3, 1, 1),
        (4, 2, 3),
        (9, 1, 1),
    ]


def test_success_probability_with_cycle_and_terminal_state(spark):
    transitions = [
        (1, 1, False, 1000),
        (1, 2, False, 1),
        (1, 3, False, 9),
        (2, 1, False, 1),
        (2, None, True, 99),
    ]
    transitions_df = make_df(
        spark, "src dst succeeds weight", [*transitions, (3, None, False, 1)]
    )
    actual = rows(success_probability(transitions_df))
    assert actual == [
        (1, 1010, pytest.approx(0.099 / 0.999)),
        (2, 100, pytest.approx(0.99 / 0.999)),
        (3, 1, 0.0),
    ]


def test_page_rank_with_dangling_and_source_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 1, 2), (2, 3, 5), (4, 3, 1)]
    adjacency = np.zeros((5, 5))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[3] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.1 / 5 + 0.9 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = rows(
        page_rank(make_df(spark, "src dst weight", edges), iterations=7, damping=0.9)
    )
    assert [score for _, score in actual] == pytest.approx(scores, rel=1e-12)


def test_find_communities_recovers_planted_cliques(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.joins.BROADCAST_ROWS", 0)
    clique_edges = [
        (a, b, 2)
        for start in (0, 10, 20)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    communities_df = find_communities(
        make_df(spark, "src dst weight", [*clique_edges, (5, 10, 1), (30, 31, 1)])
    )
    assert all(label == node // 10 * 10 for node, _, label in rows(communities_df))
    assert communities_df.count() == 20


@pytest.mark.parametrize("crowd", [4, 1000])
def test_frequent_pairs_are_exact_with_and_without_large_groups(spark, crowd):
    rng = random.Random(4)
    sizes = rng.choices([1, 2, 3, 4, 9, 30], k=30)
    groups = [
        (rng.sample(range(40), size), rng.choice([1, 1, 1, 2, 3])) for size in sizes
    ]
    pair_weights = Counter()
    for members, weight in groups:
        pair_weights.update(dict.fromkeys(combinations(sorted(members), 2), weight))
    memberships = [
        (i, member, weight, sizes[i])
        for i, (members, weight) in enumerate(groups)
        for member in members
    ]
    pairs_df = frequent_pairs(
        make_df(spark, "group_id member weight group_size", memberships), 3, crowd
    )
    assert rows(pairs_df) == sorted(
        (*pair, weight) for pair, weight in pair_weights.items() if weight >= 3
    )


def test_frequent_pairs_avoids_quadratic_expansion_of_large_groups(spark):
    large_groups_df = spark.range(200_000).selectExpr(
        "id % 2 AS group_id",
        "id div 2 AS member",
        "1L AS weight",
        "100000L AS group_size",
    )
    assert rows(
        frequent_pairs(
            large_groups_df.union(spark.sql("VALUES (2, 7, 1, 2), (2, 8, 1, 2)")), 3
        )
    ) == [(7, 8, 3)]


@pytest.mark.parametrize(("threshold", "min_size"), [(0.6, 5), (0.3, 1), (1.0, 1)])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold, min_size):
    rng, sets = random.Random(5), defaultdict(set)
    for owner in range(150):
        sets[owner] = set(
            rng.choices(
                range(60),
                [1 / (rank + 1) for rank in range(60)],
                k=rng.randrange(1, 25),
            )
        )
        if owner % 3 == 2:
            sets[owner] = sets[owner - 1] | set(
                rng.sample(range(1000), rng.randrange(6))
            )
    expected = []
    for a, b in combinations(
        [owner for owner in sets if len(sets[owner]) >= min_size], 2
    ):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if intersection_size / union_size >= threshold:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    memberships_df = make_df(
        spark,
        "owner item",
        [(owner, item) for owner, items in sets.items() for item in items],
    )
    assert (
        expected and rows(similar_sets(memberships_df, threshold, min_size)) == expected
    )


def test_compact_sequence_preserves_short_subsequences(spark):
    rng = random.Random(6)
    sequences = [
        (rng.choices(range(4), [20, 5, 2, 1], k=rng.randrange(1, 60)),)
        for _ in range(60)
    ]
    for original, compacted in rows(
        make_df(spark, "items", sequences).select("items", compact_sequence("items", 3))
    ):
        assert len(compacted) <= 35
        assert all(
            set(combinations(compacted, size)) == set(combinations(original, size))
            for size in (1, 2, 3)
        )
