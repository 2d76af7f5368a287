import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import queries, simhash
from shoptrail.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    routing_masks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    to_multiset,
    read_parquet_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_pairwise_distance(fingerprints, max_distance=4):
    close_pairs = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, close_pairs)


def brute_force_simhash_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_by_pairwise_distance(fingerprints)
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        (row[0], f) for row, f in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    return [
        (row[0], fingerprint, min_id_by_group.get(groups[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def flip_random_bits(rng, fingerprint, count, among=64):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(among), count))


@pytest.mark.parametrize("count", [10, 10**8, 10**10])
def test_fingerprints_within_max_distance_share_a_cell(count):
    rng = random.Random(1)
    masks = routing_masks(count, 4)
    assert count / 2 ** min(mask.bit_count() for mask in masks) < 4 * simhash.CELL_ROWS
    for difference in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(mask & difference == 0 for mask in masks)


def test_pivot_bound_keeps_close_pairs_and_prunes_most_distant_pairs():
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(5000)]
    base_distances, close_distances, far_distances = (
        simhash.compute_pivot_distances(
            np.array(
                [
                    flip_random_bits(rng, fingerprint, bits)
                    for fingerprint in fingerprints
                ],
                np.uint64,
            )
        )
        for bits in (0, 4, 24)
    )
    assert np.abs(base_distances - close_distances).max() <= 4
    assert (np.abs(base_distances - far_distances).max(axis=1) <= 4).mean() < 0.001


def test_components_match_brute_force_for_chains_and_tiled_dense_cluster(spark):
    rng, fingerprints = random.Random(3), set()
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                fingerprint := flip_random_bits(rng, fingerprint, rng.randint(3, 5))
            )
    fingerprints |= {flip_random_bits(rng, 2**64 - 1, 6, among=24) for _ in range(400)}
    df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (a % 2**64, b % 2**64) for a, b in link_fingerprints(df, tile_rows=20).collect()
    ]
    assert find_connected_components(fingerprints, edges) == group_by_pairwise_distance(
        fingerprints
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_corpus):
    expected = brute_force_simhash_groups(
        read_parquet_rows(sample_corpus, "documents", "doc_id", "text")
    )
    assert sum(doc_id != group_id for doc_id, _, group_id in expected) > 20
    actual = queries.simhash_groups(spark, sample_corpus)
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == to_multiset(brute_force_simhash_groups(EDGE_CASE_ROWS))
    actual = (deduplicated_df := drop_near_duplicates(odd_docs)).collect()
    assert_preserves_columns(deduplicated_df, actual)
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        zip([1, 4, 5, 6, 8, 8, None, -9, 2**40])
    )


def test_empty_corpus_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
