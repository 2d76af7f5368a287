"""File-based substitute for a topic: UTF-8 text files in `<folder>/<topic>.txt`, with one message per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Split on line feeds only. By default, Spark would also split on a carriage return inside a message.
LINE_END = "\n"


def write_lines(lines: DataFrame, folder: str, topic: str) -> None:
    """Publish the `line` column. Fail if the topic folder exists, so that a rerun cannot publish duplicates."""
    lines.select("line").write.text(f"{folder}/{topic}.txt", lineSep=LINE_END)


def read_lines(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read all published messages into a `line` column."""
    return spark.read.text(f"{folder}/{topic}.txt", lineSep=LINE_END).toDF("line")


def stream_lines(
    spark: SparkSession, folder: str, topic: str, batch_limit: Mapping[str, int]
) -> DataFrame:
    """Stream messages as topic records, with null shard and offset and the micro-batch start as the arrival time."""
    lines = spark.readStream.options(**batch_limit).text(
        f"{folder}/{topic}.txt", lineSep=LINE_END
    )
    return lines.selectExpr(
        "bigint(NULL) AS log_offset",
        "bigint(NULL) AS shard",
        "current_timestamp() AS arrival_time",
        "value AS line",
    )
