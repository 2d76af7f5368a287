"""Corpus table reader and column helpers for operators that pass through all input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `embeddings` from `<source>/<table>.parquet`."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name by appending underscores to `name` until no column name in `df` contains it."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def document_key() -> Column:
    """Return a key that identifies documents despite null or duplicate ids. Rows with the same id and text share it."""
    # Match the type of a materialized key, so that joining with one needs no cast, which would add a second shuffle.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id long, text_hash long>"
    )
