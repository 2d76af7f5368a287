"""Best-fit packing of documents into training sequences. A document that fits in one sequence is never split.

Chunks are hash-partitioned into shards of similar size, so each shard follows the corpus's length distribution. Spark
sorts each shard by descending length, and a task streams through it, keeping only the open sequences in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    expr,
    inline,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.llm.arrays import (
    to_list_array,
    group_indices,
    concat_ranges,
    to_struct_array,
)
from shoptrail.llm.tables import unique_column_name
from shoptrail.llm.texts import Texts, map_text_batches
from shoptrail.llm.tokens import broadcast_encoder
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.skew import find_hot_keys
from shoptrail.session import get_shuffle_partitions

SEQUENCE_LENGTH = 2048

# Large enough to keep the extra padding caused by sharding to a fraction of a percent.
SHARD_DOCUMENTS = 20_000


class OpenSequences:
    """Partially filled sequences, indexed by free space in a segment tree.

    Leaf r stores r if some sequence has exactly r free slots, otherwise 0. An internal node stores its subtree's max.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence, or a new one if none fits. Return the sequence index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} ids, not {length}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            sequence = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, sequence = self.capacity, self.opened
            self.opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence)
            self._refresh(free_space - length)
        return sequence, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        subtree_max = free_space if self._with_room[free_space] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node //= 2


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian 32-bit integers). A null or empty text produces one chunk containing only `end_id`. Each row is
    treated as a separate document, even if its id is null or duplicated.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def chunk_batch(texts: Texts) -> pa.Array:
        ids, offsets = encode(texts)
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_idx = group_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        bounds = np.append(offsets[doc_idx] + chunk_idx * capacity, len(ids))
        buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]
        id_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_idx), buffers
        ).cast(pa.binary())
        chunks = to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=chunk_idx * capacity,
            length=np.diff(bounds),
            ids=id_bytes,
        )
        return to_list_array(doc_idx, chunks, len(texts))

    chunks = map_text_batches(
        docs.sparkSession,
        chunk_batch,
        "array<struct<piece int, start long, length long, ids binary>>",
    )
    return docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


def compute_shard_count(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> int:
    """Return the number of shards for packing a corpus. Each document leaves at most one sequence open."""
    return max(1, math.ceil(docs.count() / shard_documents))


def pack_pieces(
    chunks: DataFrame,
    num_shards: int,
    capacity: int = SEQUENCE_LENGTH,
    hot_id_hashes: list[int] | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the chunks, using best-fit decreasing within each of `num_shards` shards.

    Requires `doc_id`, `piece` and `length`. Other columns pass through; existing `sequence_id` and `offset` columns
    are replaced. Chunks of equal length are placed in id order. `hot_id_hashes` lists the hashes of heavily skewed
    document ids, whose chunks are salted to spread them across shards.
    """
    chunks = chunks.drop("sequence_id", "offset")
    shard_col = unique_column_name(chunks, "shard")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sequences = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch[shard_col].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    sequences = OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                assignments[:, row] = sequence * num_shards + shard, offset
            output_batch = batch.drop_columns([shard_col]).append_column(
                "sequence_id", pa.array(assignments[0])
            )
            yield output_batch.append_column("offset", pa.array(assignments[1]))

    prepare_workers(chunks.sparkSession)
    salt = (
        [when(xxhash64("doc_id").isin(hot_id_hashes), spark_partition_id())]
        if hot_id_hashes
        else []
    )
    return (
        chunks.withColumn(
            shard_col, pmod(xxhash64("doc_id", "piece", "length", *salt), num_shards)
        )
        .repartitionById(
            min(num_shards, get_shuffle_partitions(chunks.sparkSession)),
            col(shard_col).cast("int"),
        )
        .sortWithinPartitions(shard_col, desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_partition,
            StructType(list(chunks.schema))
            .add("sequence_id", "long")
            .add("offset", "long"),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    keep_ids: bool = True,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Chunk and pack a corpus, returning the rows of `chunk_documents` with `ids_crc32`, `sequence_id` and `offset`.

    If `keep_ids` is False, token ids are dropped before the shuffle. Their checksum is enough for a packing plan.
    """
    chunks = chunk_documents(docs, tokenizer_file, capacity, end_id).withColumn(
        "ids_crc32", crc32("ids")
    )
    hot_id_hashes = find_hot_keys(
        docs.select(xxhash64("doc_id").alias("id_hash")), "id_hash"
    )
    num_shards = compute_shard_count(docs, shard_documents)
    return pack_pieces(
        chunks if keep_ids else chunks.drop("ids"), num_shards, capacity, hot_id_hashes
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id` and `ids`, with `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
