"""Detect benchmark contamination in training documents and remove the matching spans or documents.

Texts are tokenized into alphanumeric words, with A-Z lower-cased and all non-ASCII characters treated as letters.
A *window* is an n-gram of `window` words from a benchmark item, or the whole item if it is shorter. Window hashes are
broadcast, every document window is looked up, and each hit is verified word by word. The corpus is scanned once with
no shuffle. A benchmark too large for one broadcast is split into parts, with one corpus scan per part.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sha2, struct

from shoptrail.llm.arrays import (
    to_list_array,
    group_indices,
    concat_ranges,
    to_struct_array,
)
from shoptrail.llm.spans import replace_spans
from shoptrail.llm.tables import unique_column_name
from shoptrail.llm.texts import LETTERS_AND_DIGITS, Texts, Words, map_text_batches
from shoptrail.operators.joins import skewed_join
from shoptrail.workspace import materialize_as_parquet

WINDOW = 10

# Maximum bytes of benchmark text per broadcast, excluding the longest item. The broadcast is about ten times larger.
PART_BYTES = 8 << 20


class WindowSet:
    """Hash index of the distinct windows in benchmark items. Word ids start at 1, and short windows are zero-padded."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = Words(Texts(texts), LETTERS_AND_DIGITS)
        codes, self._vocabulary = words.coded()
        sizes = np.minimum(words.counts, window)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        item_indices = group_indices(counts)
        windows = _extract_windows(
            codes + 1,
            concat_ranges(words.offsets[:-1], counts),
            sizes[item_indices],
            window,
        )

        # In the rare case of a hash collision, retry with another multiplier.
        for self._multiplier in map(np.uint64, itertools.count(0x9E3779B97F4A7C15, 2)):
            hashes = np.zeros(len(windows), np.uint64)
            for column in windows.T:
                hashes = np.where(
                    column > 0,
                    (hashes + column.astype(np.uint64)) * self._multiplier,
                    hashes,
                )
            self._hashes, first_indices, window_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self._windows = windows[first_indices]
            if np.array_equal(self._windows[window_ids], windows):
                break

        self._sizes = set(sizes[sizes > 0].tolist())
        self._shift = np.uint64(64 - max(16, (8 * len(self._hashes)).bit_length()))
        self._occupied = np.zeros(1 << (64 - int(self._shift)), bool)
        self._occupied[self._hashes >> self._shift] = True
        sort_order = np.argsort(window_ids, kind="stable")
        self._items = to_list_array(
            window_ids[sort_order],
            item_ids.take(item_indices[sort_order]),
            len(self._hashes),
        )

    def _hits(self, words: Words) -> Iterator[np.ndarray]:
        """Yield the verified matches for each window size, as rows of (first word, end word, window id)."""
        word_ids = words.numbers_in(self._vocabulary)
        word_ids_u64 = word_ids.astype(np.uint64)
        hashes = np.zeros(len(words) + 1, np.uint64)
        for size in range(1, max(self._sizes, default=0) + 1):
            hashes = (hashes[:-1] + word_ids_u64[size - 1 :]) * self._multiplier
            if size in self._sizes:
                starts = np.flatnonzero(self._occupied[hashes >> self._shift])
                window_ids = np.searchsorted(self._hashes, hashes[starts]).clip(
                    max=len(self._hashes) - 1
                )
                is_candidate = (self._hashes[window_ids] == hashes[starts]) & (
                    words.owners[starts] == words.owners[starts + size - 1]
                )
                starts = starts[is_candidate]
                window_ids = window_ids[is_candidate]
                candidates = _extract_windows(
                    word_ids, starts, np.full(len(starts), size), self._windows.shape[1]
                )
                is_match = (candidates == self._windows[window_ids]).all(axis=1) & (
                    candidates[:, size - 1] > 0
                )
                yield np.column_stack([starts, starts + size, window_ids])[is_match]

    def scan(self, texts: Texts) -> pa.Array:
        """Return each text's word count, the spans covered by matching windows, and the matched item ids."""
        words = Words(texts, LETTERS_AND_DIGITS)
        hits = np.concatenate([np.zeros((0, 3), np.int64), *self._hits(words)])
        starts, ends, window_ids = hits[np.argsort(hits[:, 0])].T
        windows_by_text = to_list_array(
            words.owners[starts], pa.array(window_ids), len(texts)
        )
        items = [
            (
                self._items.take(matches.values.unique())
                .flatten()
                .unique()
                .drop_null()
                .to_pylist()
                if len(matches)
                else []
            )
            for matches in windows_by_text
        ]

        running_max_end = np.maximum.accumulate(ends)
        is_span_start = starts >= np.append(0, running_max_end)[:-1]
        starts = starts[is_span_start]
        ends = running_max_end[np.roll(is_span_start, -1)]
        text_indices = words.owners[starts]
        spans = to_struct_array(
            first_word=starts - words.offsets[text_indices],
            end_word=ends - words.offsets[text_indices],
            start=texts.code_points(words.starts[starts]),
            end=texts.code_points(words.ends[ends - 1]),
        )
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(text_indices, spans, len(texts)),
            items=pa.array(items, self._items.type),
        )


def _extract_windows(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    columns = [
        np.where(step < sizes, word_ids[starts + np.minimum(step, sizes - 1)], 0)
        for step in range(width)
    ]
    return np.column_stack(columns)


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark items, adding parts until each part's measured size is within the limit."""
    items = (
        benchmark.selectExpr("item_id", "string(text) AS text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    size_expr = "octet_length(text) + 8"
    total_bytes, max_item_bytes = items.selectExpr(
        f"coalesce(sum({size_expr}), 0)", f"max({size_expr})"
    ).first()
    num_parts = max(1, math.ceil(total_bytes / part_bytes))
    while num_parts > 1:
        sizes = items.groupBy(expr(f"pmod(xxhash64(item_id, text), {num_parts})")).agg(
            expr(f"sum({size_expr}) AS size")
        )
        if sizes.agg(F.max("size")).first()[0] <= part_bytes + max_item_bytes:
            break
        num_parts += 1 + num_parts // 4
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {num_parts}) = {part}")
        for part in range(num_parts)
    ]


def _scan(part: DataFrame, window: int) -> Column:
    spark = part.sparkSession
    item_ids, texts = (column.combine_chunks() for column in part.toArrow().columns)
    broadcast_windows = spark.sparkContext.broadcast(WindowSet(item_ids, texts, window))
    return_type = (
        "struct<n_words long, spans array<struct<first_word long, end_word long, start long, end long>>,"
        f" items array<{part.schema['item_id'].dataType.simpleString()}>>"
    )
    return map_text_batches(
        spark, lambda batch: broadcast_windows.value.scan(batch), return_type
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of `WindowSet.scan` results for the whole benchmark. Return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    overlap_col, digest_col, extra_hits_col = (
        unique_column_name(docs, name) for name in ("overlap", "digest", "more")
    )
    first_part, *other_parts = _parts(benchmark, part_bytes)
    scanned = docs.withColumn(overlap_col, _scan(first_part, window))
    if not other_parts:
        return scanned, overlap_col

    def find_hits(part: DataFrame) -> DataFrame:
        scan_results = docs.select(
            sha2("text", 256).alias(digest_col), _scan(part, window).alias("found")
        )
        return materialize_as_parquet(
            scan_results.filter("size(found.spans) > 0").distinct()
        )

    hits = (
        reduce(DataFrame.unionByName, map(find_hits, other_parts))
        .groupBy(digest_col)
        .agg(collect_list("found").alias(extra_hits_col))
    )
    joined = skewed_join(
        scanned.withColumn(digest_col, sha2("text", 256)), hits, [digest_col], "left"
    )
    merged_fields = [
        expr(
            f"concat({overlap_col}.{field}, coalesce(flatten({extra_hits_col}.{field}), array())) AS {field}"
        )
        for field in ("spans", "items")
    ]
    return (
        joined.withColumn(
            overlap_col, struct(f"{overlap_col}.n_words", *merged_fields)
        ).drop(digest_col, extra_hits_col),
        overlap_col,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report contamination for every row, including those with null or duplicate ids.

    `benchmark` must have `item_id` and `text` columns. Returns `doc_id`, `n_words`, `n_hit` (the number of words in
    any matching window), `spans` (the matched ranges, as word offsets `first_word`, `end_word` and character offsets
    `start`, `end`) and sorted, distinct `item_ids`. Null text has zero words. Items with no words never match, and
    items with a null id can match but are omitted from `item_ids`.
    """
    scanned, overlap_col = _with_overlap(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    # Spans from different benchmark parts may overlap, so count each word only once.
    hit_count_expr = """aggregate(spans, named_struct('words', 0L, 'reach', 0L), (so_far, span) -> named_struct(
        'words', so_far.words + greatest(0, span.end_word - greatest(span.first_word, so_far.reach)),
        'reach', greatest(so_far.reach, span.end_word))).words"""
    overlaps = scanned.selectExpr(
        "doc_id",
        f"{overlap_col}.n_words",
        f"sort_array({overlap_col}.spans) AS spans",
        f"{overlap_col}.items",
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        f"{hit_count_expr} AS n_hit",
        "spans",
        "sort_array(array_distinct(items)) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows that contain any benchmark window. Rows with null or empty text are kept."""
    scanned, overlap_col = _with_overlap(docs, benchmark, window, part_bytes)
    return scanned.filter(f"size({overlap_col}.spans) = 0").drop(overlap_col)


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
    replacement: str = "",
) -> DataFrame:
    """Replace each contaminated span of `text` with `replacement`, keeping all rows. Null text stays null."""
    scanned, overlap_col = _with_overlap(docs, benchmark, window, part_bytes)
    return replace_spans(scanned, col(f"{overlap_col}.spans"), replacement).drop(
        overlap_col
    )
