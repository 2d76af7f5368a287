"""Exact top-k search by inner product, which finds each query's k-th score without sorting or shuffling scores.

Query blocks and candidate blocks are paired into tiles of bounded size, and each tile scores all of its pairs. The
per-tile histograms are summed into a global one per query. The bin containing the k-th score becomes the range of the
next, finer histogram, until the bin width is 1. A final pass keeps all higher scores and breaks ties by smallest id.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, floor, forall, lit, transform

from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.ranking import top_per_group
from shoptrail.session import get_shuffle_partitions
from shoptrail.workspace import materialize_as_parquet

BLOCK_ROWS = 4096
BIN_BITS = 9

_QUERY_BATCH_SIZE = 128
_NO_SCORE = -(1 << 62)


def quantise_vectors(
    df: DataFrame, vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantised to floor(`scale` * x).

    Rows are dropped if their vector is null or contains a null or non-finite component.
    """
    is_finite = forall(
        vector_col, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    quantised = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    return df.filter(is_finite).select("vec_id", quantised.alias("vector"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield the search state columns of each query batch, with its scores against all candidates."""
    left, right = _to_matrix(queries), _to_matrix(candidates)
    dim = min(left.shape[1], right.shape[1])
    # float64 matrix multiplication is much faster, and is exact as long as sums fit in 53 bits.
    fits_float64 = (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * dim
        < 1 << 53
    )
    left, right = (
        matrix[:, :dim].astype(np.float64 if fits_float64 else np.int64)
        for matrix in (left, right)
    )
    columns = {
        name: queries[name].to_numpy()[:, None]
        for name in ("vec_id", "low", "bits", "wanted")
    }
    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        state = {
            name: column[start : start + _QUERY_BATCH_SIZE]
            for name, column in columns.items()
        }
        scores = (left[start : start + _QUERY_BATCH_SIZE] @ right.T).astype(np.int64)
        scores[state["vec_id"] == candidates["vec_id"].to_numpy()] = _NO_SCORE
        yield state, scores


def _table(chunks: list[np.ndarray], *names: str) -> pa.Table:
    return pa.table(
        dict(
            zip(
                names,
                np.concatenate([np.zeros((len(names), 0), np.int64), *chunks], axis=1),
            )
        )
    )


def _compute_score_histograms(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count each query's in-range scores by bin. Skip bins below the tile's k-th score: the global k-th is no lower."""
    num_bins, chunks = 1 << BIN_BITS, []
    for state, scores in _iter_score_batches(queries, candidates):
        scores -= state["low"]
        bins = (
            scores >> np.maximum(state["bits"] - BIN_BITS, 0)
        ) + num_bins * np.arange(len(scores))[:, None]
        counts = np.bincount(
            bins[scores >> state["bits"] == 0], minlength=num_bins * len(scores)
        ).reshape(-1, num_bins)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < state["wanted"]))
        chunks.append(
            np.stack(
                [state["vec_id"][query_idx, 0], bin_idx, counts[query_idx, bin_idx]]
            )
        )
    return _table(chunks, "vec_id", "bin", "scores")


def _select_top_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Select the candidates above each query's k-th score, plus up to `wanted` ties in ascending id order."""
    candidates = candidates.sort_by("vec_id")
    chunks = []
    candidate_ids = candidates["vec_id"].to_numpy()
    for state, scores in _iter_score_batches(queries, candidates):
        is_tie = scores == state["low"]
        row_idx, col_idx = np.nonzero(
            (scores > state["low"])
            | is_tie & (is_tie.cumsum(axis=1) <= state["wanted"])
        )
        chunks.append(
            np.stack(
                [
                    state["vec_id"][row_idx, 0],
                    candidate_ids[col_idx],
                    scores[row_idx, col_idx],
                ]
            )
        )
    return _table(chunks, "query_id", "vec_id", "score")


@dataclass(frozen=True)
class _Tiles:
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int

    def apply(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        block_counts = {
            "query_block": self.query_blocks,
            "candidate_block": self.candidate_blocks,
        }
        # Set the partition count explicitly: AQE sizes tasks by bytes, which badly underestimates a tile's CPU cost.
        num_partitions = min(
            self.query_blocks * self.candidate_blocks,
            4 * get_shuffle_partitions(queries.sparkSession),
        )

        def group_by_tile(df: DataFrame, hash_col: str, explode_col: str):
            hashed = f"pmod(xxhash64(vec_id), {block_counts[hash_col]}) AS {hash_col}"
            exploded = f"explode(sequence(0L, {block_counts[explode_col] - 1})) AS {explode_col}"
            return (
                df.selectExpr("*", hashed, exploded)
                .repartition(num_partitions, *block_counts)
                .groupBy(*block_counts)
            )

        candidates = group_by_tile(self.candidates, "candidate_block", "query_block")
        return (
            group_by_tile(queries, "query_block", "candidate_block")
            .cogroup(candidates)
            .applyInArrow(func, schema)
        )


def _narrow_score_ranges(queries: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    above_expr = (
        "sum(scores) OVER (PARTITION BY vec_id ORDER BY bin DESC) - scores AS above"
    )
    totals = (
        histograms.groupBy("vec_id", "bin")
        .agg(expr("sum(scores) AS scores"))
        .selectExpr("*", above_expr)
    )
    bins_per_query = totals.groupBy("vec_id").agg(
        expr("collect_list(struct(bin, above)) AS steps")
    )
    chosen_bin_expr = "array_min(filter(steps, step -> step.above < wanted)) AS chosen"
    next_bits_expr = f"greatest(bits - {BIN_BITS}, 0)"
    return (
        queries.join(bins_per_query, "vec_id")
        .selectExpr("*", chosen_bin_expr)
        .selectExpr(
            "vec_id",
            "vector",
            f"low + shiftleft(chosen.bin, int({next_bits_expr})) AS low",
            f"{next_bits_expr} AS bits",
            "wanted - chosen.above AS wanted",
        )
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize one valid vector per id with its `norm`. Return the DataFrame, row count and maximum norm."""
    valid = vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        expr("min(vector) AS vector")
    )
    materialized = materialize_as_parquet(
        deduplicated.selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)) AS norm"
        )
    )
    return (
        materialized,
        *materialized.selectExpr("count(*)", "coalesce(max(norm), 0D)").first(),
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Self-matches (same id) are excluded, and ties are broken by
    smallest id. Rows with a null id, vector or component are dropped; ids are deduplicated by keeping the smallest
    vector. Shorter vectors are zero-padded. Raises ValueError if scores could overflow.
    """
    prepare_workers(queries.sparkSession)
    queries, query_count, max_query_norm = _prepare_vectors(queries)
    candidates, candidate_count, max_candidate_norm = _prepare_vectors(candidates)
    if max_query_norm * max_candidate_norm >= 2**60:
        raise ValueError(
            "the vectors are too long for 64-bit scores; quantise them with a smaller scale"
        )
    block_counts = (
        max(1, math.ceil(count / block_rows))
        for count in (query_count, candidate_count)
    )
    tiles = _Tiles(candidates.drop("norm"), *block_counts)

    # A query's k-th score is the `wanted`-th highest in [low, low + 2 ** bits). The norms' product bounds all scores.
    bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
    bits = (2 * bound).bit_length()
    ranges = queries.selectExpr(
        "vec_id", "vector", f"{-bound}L AS low", f"{bits}L AS bits", f"{k}L AS wanted"
    )
    for _ in range(math.ceil(bits / BIN_BITS)):
        ranges = materialize_as_parquet(
            _narrow_score_ranges(
                ranges,
                tiles.apply(
                    ranges,
                    _compute_score_histograms,
                    "vec_id long, bin long, scores long",
                ),
            )
        )

    top_candidates = tiles.apply(
        ranges, _select_top_candidates, "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(top_candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")
