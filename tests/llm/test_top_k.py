import math
import random

import pytest

from shoptrail.llm.top_k import exact_top_k, quantise_vectors
from tests.llm.corpora import make_corpus_df, to_multiset, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 3000])
def test_matches_brute_force_with_ties_and_duplicates_across_tiles(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (
            i,
            (
                [rng.randint(-largest, largest) for _ in range(4)]
                if i % 3
                else [largest] * 4
            ),
        )
        for i in range(300)
    ]
    vectors += [(300, [0] * 4), (305, []), (310, [largest])]
    df = with_clashing_columns(make_corpus_df(spark, vectors, VECTORS_SCHEMA))
    actual = exact_top_k(df.filter("vec_id % 5 = 0"), df, k=7, block_rows=50)
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k([row for row in vectors if row[0] % 5 == 0], vectors, 7)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [0.5, -0.001]), (2, [-0.5, 0.1]), (3, [0.0, 0.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    duplicate_id_rows = [valid_rows[0], (2, [0.9, 0.9])]
    vectors_df = quantise_vectors(
        make_corpus_df(
            spark,
            [*valid_rows, *invalid_rows, *duplicate_id_rows],
            "vec_id long, embedding array<double>",
        ),
        scale=16,
    )
    quantised_rows = [
        (i, [math.floor(16 * x) for x in vector]) for i, vector in valid_rows
    ]
    assert to_multiset(exact_top_k(vectors_df, vectors_df)) == to_multiset(
        brute_force_top_k(quantised_rows, quantised_rows, 5)
    )


def test_query_without_candidates_returns_no_rows(spark):
    single_row_df = make_corpus_df(spark, [(1, [3])], VECTORS_SCHEMA)
    assert (
        exact_top_k(single_row_df, single_row_df).collect()
        == exact_top_k(single_row_df.limit(0), single_row_df.limit(0)).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_corpus_df(
        spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA
    )
    with pytest.raises(ValueError, match="64-bit"):
        exact_top_k(large_values_df, large_values_df)
