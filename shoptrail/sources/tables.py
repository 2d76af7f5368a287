"""Readers for the input tables.

A *source* is the location of the tables: either a folder containing `<table>.parquet` for each table (a single file
or a folder of files), or `catalog:<database>` for tables registered in the session's catalog.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.functions.actions import (
    DAY_PARTITION_COLUMN,
    decode_actions,
    filter_by_date_range,
)
from shoptrail.functions.ad_lines import parse_ad_events
from shoptrail.sources.schemas import ACTIONS, AD_CLICKS, AD_IMPRESSIONS, SCHEMAS

CATALOG_PREFIX = "catalog:"
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def _get_catalog_table_name(source: str, table: str) -> str | None:
    return (
        f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        if source.startswith(CATALOG_PREFIX)
        else None
    )


def _path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, source: str, table: str, refresh: bool = False
) -> DataFrame:
    """Read an input table, using the declared schema to avoid schema inference.

    Spark caches the file listings of catalog tables per session. Set `refresh` to pick up external writes.
    """
    if catalog_table := _get_catalog_table_name(source, table):
        if refresh:
            spark.catalog.refreshTable(catalog_table)
        return spark.read.table(catalog_table)
    return spark.read.schema(SCHEMAS[table]).parquet(_path(source, table))


def read_in_small_splits(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table in small splits, for jobs that shuffle entire rows across many partitions.

    With more than 200 shuffle partitions, a map task buffers its input in memory at many times the on-disk size. Split
    size is a session-level setting, so the scan uses a separate session. A size set by the caller takes precedence.
    """
    scan_session = spark.newSession()
    for key, value in (
        SMALL_SPLITS | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    df = read_table(scan_session, source, table)
    # A union inherits the session of its left side, which binds the result to the caller's session.
    return create_empty_df(spark, df.schema.toDDL()).unionByName(df)


def read_checked_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table, raising ValueError if its column names or types differ from the declared schema."""
    catalog_table = _get_catalog_table_name(source, table)
    df = (
        spark.read.table(catalog_table)
        if catalog_table
        else spark.read.parquet(_path(source, table), mergeSchema=True)
    )
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    actual = set(df.drop(DAY_PARTITION_COLUMN).dtypes)
    if actual != expected:
        raise ValueError(
            f"{table} lacks columns {sorted(expected - actual)} and has others {sorted(actual - expected)}"
        )
    return read_table(spark, source, table).drop(DAY_PARTITION_COLUMN)


def stream_table(
    spark: SparkSession, source: str, table: str, batch_limit: Mapping[str, int]
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, including files added later."""
    reader = spark.readStream.options(**batch_limit)
    if catalog_table := _get_catalog_table_name(source, table):
        return reader.table(catalog_table)
    # The file stream source rejects a path to a single file but accepts a glob that matches a file or a folder.
    glob_pattern = re.sub(r"parquet$", "{parquet}", _path(source, table))
    return reader.schema(SCHEMAS[table]).parquet(glob_pattern)


def read_actions(
    spark: SparkSession,
    source: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Read and decode the actions in an inclusive date range. An empty bound leaves that end unbounded."""
    return decode_actions(
        filter_by_date_range(read_table(spark, source, ACTIONS), start_date, end_date)
    )


def read_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read valid clicks from the retained click log, including duplicates and late events."""
    return parse_ad_events(read_table(spark, source, AD_CLICKS))


def read_ad_impressions(spark: SparkSession, source: str) -> DataFrame:
    """Read valid impressions from the retained impression log, including duplicates and late events."""
    return parse_ad_events(read_table(spark, source, AD_IMPRESSIONS))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")
