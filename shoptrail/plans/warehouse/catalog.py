"""Load the shop's tables into a catalog database, which any job can then read as `catalog:<database>`."""

import re
import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.actions import DAY_PARTITION_COLUMN, with_day_partition
from shoptrail.session import CATALOG_SETTING, run_concurrently
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, SCHEMAS, USERS
from shoptrail.sources.tables import read_checked_table
from shoptrail.workspace import resolve_output_folder

SHOP_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column. Each column is scanned separately."""
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]
    column_dfs = [
        tables[name].selectExpr(f"{index} AS number", f"string({column}) AS value")
        for index, (name, column) in enumerate(columns)
    ]
    column_stats = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("number", "value")
        .agg(expr("count(*) AS weight"))
        .groupBy("number")
        .agg(
            expr("sum(weight) AS row_count"),
            expr("sum(if(value IS NULL, weight, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
    )
    values_sql = ", ".join(
        f"({index}, '{name}', '{column}')"
        for index, (name, column) in enumerate(columns)
    )
    column_lookup = column_stats.sparkSession.sql(
        f"VALUES {values_sql} AS names(number, table_name, column_name)"
    )
    return column_lookup.join(column_stats, "number", "left").drop("number").fillna(0)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write(name: str, rows: DataFrame, path: str) -> None:
    if name == ACTIONS:
        with_day_partition(rows).hint(
            "rebalance", DAY_PARTITION_COLUMN
        ).write.partitionBy(DAY_PARTITION_COLUMN).parquet(path)
    else:
        rows.write.parquet(path)


def load_tables(
    spark: SparkSession,
    source: str,
    database: str,
    tables: Sequence[str],
    output: str | None = None,
) -> None:
    """Load input tables into a catalog database, replacing existing versions. The clickstream is partitioned by day.

    Nothing is loaded if any input fails schema validation. Files are written to new folders under `output`, and the
    catalog tables are replaced only after all writes succeed, so a failed write leaves the existing tables intact.
    `output` defaults to the warehouse directory if the catalog is persistent, and to the shared folder otherwise.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name")
    input_dfs = run_concurrently(
        spark, *[partial(read_checked_table, spark, source, name) for name in tables]
    )
    if not output and spark.conf.get(CATALOG_SETTING) == "hive":
        output = f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"
    folder = resolve_output_folder(spark, output)
    paths = [f"{folder}/{name}-{uuid.uuid4().hex[:12]}" for name in tables]
    run_concurrently(
        spark,
        *[partial(_write, *write_args) for write_args in zip(tables, input_dfs, paths)],
    )

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(folder)}"
    )
    for name, path in zip(tables, paths):
        partition_clause = (
            f"PARTITIONED BY ({DAY_PARTITION_COLUMN} string)" if name == ACTIONS else ""
        )
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} ({SCHEMAS[name]}) USING parquet {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        if partition_clause:
            spark.catalog.recoverPartitions(f"{database}.{name}")


def warehouse_load(
    spark: SparkSession,
    source: str,
    database: str = "shoptrail",
    tables: Sequence[str] = SHOP_TABLES,
    output: str | None = None,
    preview_rows: int = 3,
) -> DataFrame:
    """Load the clickstream and dimension tables unchanged into a catalog database, then profile the loaded tables."""
    load_tables(spark, source, database, tables, output)
    loaded_tables = {
        name: spark.table(f"{database}.{name}").drop(DAY_PARTITION_COLUMN)
        for name in tables
    }
    if preview_rows:
        for table in loaded_tables.values():
            table.show(preview_rows)
    return profile_columns(loaded_tables)
