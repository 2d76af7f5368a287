"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

`<path>/tokens` has one row per document, in files (shards) sorted by ascending `doc_id`. Its columns are `doc_id`,
`shard`, `offset` (the document's token offset in its shard), `stop`, `n_tokens` and `ids`. Row groups and pages are
small and have page indexes, so filters on `doc_id` or positions skip unrelated data, and reading the other columns
never scans the ids. `<path>/shards` is written last and stores the global token offset of each shard.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from shoptrail.llm.arrays import group_offsets
from shoptrail.llm.texts import iter_text_batches
from shoptrail.llm.tokens import broadcast_encoder
from shoptrail.llm.workers import prepare_workers
from shoptrail.operators.joins import skewed_join

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, stop long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids: `dictionary` or `delta` encoding, and row group and page sizes for skipping."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Parquet writer. Version 2 delta-encodes integers that use no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each document, append `eos_id` and write the ids to `path`, which must not already hold token files.

    A null or empty text is stored as just `eos_id`. Every row is written: null document ids sort first, and rows with
    duplicate ids are ordered deterministically by text hash.
    """
    spark = docs.sparkSession
    encode = broadcast_encoder(spark, tokenizer_file, eos_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                ids, offsets = encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "shard": np.full(
                            len(texts), TaskContext.get().partitionId(), np.int32
                        ),
                        "offset": token_offset + offsets[:-1],
                        "stop": token_offset + offsets[1:],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    }
                )
                row_offset += len(texts)
                token_offset += len(ids)

    prepare_workers(spark)
    # The last sort key acts as a salt, so that heavily duplicated rows can be spread across shards.
    salted = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "spark_partition_id() AS origin",
    )
    sorted_df = salted.orderBy("doc_id", xxhash64("text"), "origin").drop("origin")
    sorted_df.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    shard_sizes = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(expr("max(stop) AS shard_tokens"))
    )
    shard_start_expr = (
        "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS shard_start"
    )
    shard_sizes.selectExpr("shard", shard_start_expr, "shard_tokens").write.parquet(
        f"{path}/shards"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    joined = skewed_join(documents, shards, ["shard"], lookup_rows=shards.count())
    return joined.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` and `n_tokens` are pushed down to the page indexes, and `ids` is only read if selected.
    """
    return _with_global_offsets(_read_tokens(spark, path), _read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in the global offset range `[start, stop)`, as `doc_id`, `start` and `ids`."""
    shards = _read_shards(spark, path).filter(
        f"greatest(shard_start, {start}) < least(shard_start + shard_tokens, {stop})"
    )
    first, last = shards.selectExpr(
        "min(struct(shard, shard_start))", "max(struct(shard, shard_start))"
    ).first()
    predicate = "false"
    if first:
        predicate = (
            f"shard BETWEEN {first.shard} AND {last.shard}"
            f" AND (shard > {first.shard} OR stop > {start - first.shard_start})"
            f" AND (shard < {last.shard} OR offset < {stop - last.shard_start})"
        )
    slice_offset = f"greatest({start} - start, 0)"
    slice_expr = f"slice(ids, int({slice_offset}) + 1, int(least(n_tokens, {stop} - start) - {slice_offset})) AS ids"
    documents = _with_global_offsets(
        _read_tokens(spark, path).filter(predicate), shards
    )
    return documents.selectExpr(
        "doc_id", f"start + {slice_offset} AS start", slice_expr
    )


def ids_crc32(spark: SparkSession, ids_col: str = "ids") -> Column:
    """Return the CRC-32 of each list of token ids, serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = pairwise(
            group_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        return pa.array(
            [zlib.crc32(flat_ids[start:stop]) for start, stop in bounds], pa.int64()
        )

    prepare_workers(spark)
    return arrow_udf(compute_checksums, "long")(ids_col)
