"""Large Parquet tables partitioned by day."""

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.functions.times import day_of
from shoptrail.sources.folders import exists, publish
from shoptrail.sources.tables import create_empty_df

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Matches Spark's rebalancing, which merges partitions smaller than this fraction of the advisory size.
SMALL_FILE_SHARE = 0.2


def meets_min_file_size(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether `size_bytes` is large enough for a separate file, based on the advisory partition size."""
    java_utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return size_bytes >= SMALL_FILE_SHARE * java_utils.byteStringAsBytes(
        spark.conf.get(ADVISORY_SIZE)
    )


def rebalance_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Rebalance by `day` before a write, so small days produce one file and large days are split by size."""
    return df.withColumn("_day", day).hint("rebalance", "_day").drop("_day")


def replace_days(
    df: DataFrame, path: str, day_column: str, rebalance: bool = True
) -> DataFrame:
    """Overwrite only the day partitions present in `df` and return the stored table.

    Rebalancing produces one file for a small day and lets Spark split a large day across tasks by size. It can be
    skipped if `df` is already partitioned by day.
    """
    writer = (df.hint("rebalance", day_column) if rebalance else df).write.partitionBy(
        day_column
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class EventLog:
    """Append-only table stored as plain Parquet in `<path>/commit=<id>/day=<event date>`."""

    def __init__(self, spark: SparkSession, path: str, columns: str, time_column: str):
        self.spark = spark
        self.path = path
        self._columns = columns
        self._time = time_column

    def append(self, df: DataFrame, commit_id: str) -> None:
        """Append `df` atomically without modifying existing data. Retrying the same `commit_id` is a no-op."""
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        commit_path = f"{self.path}/commit={quote(commit_id, safe='')}"
        if not exists(self.spark, commit_path):
            df = rebalance_by_day(
                df.select(StructType.fromDDL(self._columns).fieldNames()),
                day_of(self._time),
            )
            df.withColumn("day", day_of(self._time)).write.partitionBy("day").parquet(
                temp_path
            )
            publish(self.spark, temp_path, commit_path)

    def read(self) -> DataFrame:
        """Return all rows, including the `day` column for partition pruning."""
        schema = f"{self._columns}, day date"
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).drop("commit")
