"""Near-duplicate detection with SimHash and pivot-based filtering.

For each distinct fingerprint, we compute a vector of Hamming distances to a set of reference fingerprints (pivots).
By the triangle inequality, the largest element-wise difference between two vectors is a lower bound on the distance
between their fingerprints. Candidate pairs are pruned on that bound, and the rest are verified by exact distance.

Pivot distances are unsuitable as partition keys: nearly all of them are within a few bits of 32, so adjacent ranges
would hold most of the corpus. Instead, fingerprints are routed to *cells* by blocks of their bits, such that any pair
within the distance threshold shares a cell. Skewed cells are split into tiles that are distributed across tasks.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, pmod
from xxhash import xxh64_intdigest

from shoptrail.llm.arrays import group_offsets, group_indices, concat_ranges
from shoptrail.llm.tables import document_key, unique_column_name
from shoptrail.llm.texts import NOT_WHITE_SPACE, Texts, Words, map_text_batches
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.graphs import component_labels
from shoptrail.operators.joins import skewed_join
from shoptrail.session import get_shuffle_partitions
from shoptrail.workspace import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64)

# CELL_ROWS is the target cell size. Cells with more than TILE_ROWS rows are split into tiles.
CELL_ROWS = 256
TILE_ROWS = 1024

_ROWS_PER_CALL = 100_000
_MAX_ROUTING_MASKS = 256
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = Words(texts, NOT_WHITE_SPACE)
    # Normalize to exactly one space after each word, so that every shingle is a slice of the same buffer.
    lowered = np.frombuffer(texts.data.lower(), np.uint8).copy()
    keep_mask = texts.mapped(NOT_WHITE_SPACE).astype(bool)
    lowered[words.ends], keep_mask[words.ends] = ord(" "), True
    buffer = lowered[keep_mask].tobytes()
    starts = group_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_indices = group_indices(shingle_counts)
    first = concat_ranges(words.offsets[:-1], shingle_counts)
    slices = map(
        slice,
        memoryview(starts[first]),
        memoryview(starts[first + shingle_sizes[text_indices]] - 1),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(buffer.__getitem__, slices), repeat(HASH_SEED)),
        "<u8",
        len(first),
    )

    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `document` key and its 64-bit SimHash `fingerprint`.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 of more than half
    of the shingles. A text shorter than `shingle_words` is a single shingle. Null texts and texts with no words have
    fingerprint 0.
    """
    fingerprint = map_text_batches(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    return docs.select(
        document_key().alias("document"), fingerprint.alias("fingerprint")
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every fingerprint to every pivot."""
    return np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    ).astype(np.int8)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_tiles(table: pa.Table, max_distance: int) -> pa.Table:
    """Return edges that connect all fingerprints within `max_distance` in each tile, with at most one edge per row."""
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints)
    # Sort by tile and distance to the first pivot, so that each row's candidates are the rows directly after it.
    keys = (
        256 * np.unique(table["tile"].to_numpy(), return_inverse=True)[1]
        + pivot_distances[:, 0]
    )
    order = np.lexsort([fingerprints, keys])
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    keys = keys[order]
    row_indices = np.arange(len(keys))
    candidate_counts = (
        np.searchsorted(keys, keys + max_distance, "right") - row_indices - 1
    )

    roots, active = row_indices.copy(), row_indices
    for offset in range(1, candidate_counts.max(initial=0) + 1):
        active = active[candidate_counts[active] >= offset]
        left = active[roots[active] != roots[active + offset]]
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        roots = _union_components(roots, left, left + offset)
    signed = fingerprints.view(np.int64)
    return pa.table({"src": signed[roots], "dst": signed}).filter(roots != row_indices)


def routing_masks(
    count: int, max_distance: int, cell_rows: int = CELL_ROWS
) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` are equal under at least one mask.

    The bits are divided into blocks, and each mask omits `max_distance` blocks. More blocks give more masks and
    smaller cells.
    """
    num_blocks = max_distance + 1
    while count > cell_rows * 2 ** (64 - 64 * max_distance / num_blocks):
        if (
            num_blocks == 64
            or math.comb(num_blocks + 1, max_distance) > _MAX_ROUTING_MASKS
        ):
            break
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`src`, `dst`) that transitively connect all pairs of `fingerprint` values within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    spark = distinct_df.sparkSession
    count = distinct_df.count()
    masks = (
        np.array(routing_masks(count, max_distance, cell_rows), np.uint64)
        .view(np.int64)
        .tolist()
    )
    cell_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    routed = distinct_df.selectExpr(
        "fingerprint", f"explode(array({cell_exprs})) AS cell"
    )

    split_counts = routed.groupBy("cell").agg(
        expr(f"ceil(count(*) / {tile_rows}) AS parts")
    )
    skewed_cells = materialize_as_parquet(split_counts.filter("parts > 1"))
    num_skewed_cells, tile_sides = skewed_cells.selectExpr(
        "count(*)", "coalesce(sum(parts * parts), 0)"
    ).first()
    salted = skewed_join(
        routed, skewed_cells, ["cell"], "left", num_skewed_cells
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS own",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS other",
    )
    tiles = salted.selectExpr(
        "fingerprint", "xxhash64(cell, least(own, other), greatest(own, other)) AS tile"
    )

    prepare_workers(spark)
    num_groups = max(
        get_shuffle_partitions(spark),
        (count * len(masks) + tile_sides * tile_rows) // _ROWS_PER_CALL,
    )
    bundles = tiles.withColumn("bundle", pmod("tile", num_groups)).repartition(
        get_shuffle_partitions(spark), "bundle"
    )
    return bundles.groupBy("bundle").applyInArrow(
        lambda table: _link_tiles(table, max_distance), "src long, dst long"
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the group `label` of each distinct `fingerprint`, and the key of each group's `first` document."""
    sort_key = "struct(document.doc_id IS NULL AS no_id, document)"
    distinct_df = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(expr(f"min({sort_key}) AS first"))
    )
    components = component_labels(link_fingerprints(distinct_df, max_distance))
    labelled = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize_as_parquet(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    return members.drop("first"), members.groupBy("label").agg(
        expr("min(first).document AS first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with null or duplicate ids are
    included; `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize_as_parquet(fingerprint_documents(docs, shingle_words))
    members, canonical = _group_fingerprints(fingerprints, max_distance)
    components = skewed_join(members, canonical, ["label"]).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    return skewed_join(
        fingerprints.select("document.doc_id", "fingerprint"),
        components,
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group. Ties on both id and text are broken arbitrarily."""
    _, canonical = _group_fingerprints(
        materialize_as_parquet(fingerprint_documents(docs, shingle_words)), max_distance
    )
    key_col = unique_column_name(docs, "document")
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(
        canonical.selectExpr(f"first AS {key_col}"), key_col, "left_semi"
    ).drop(key_col)
