"""Helpers for small files and folders on any cluster file system, using the Hadoop FileSystem API via the JVM."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List entry names that contain only letters, digits and '.-_='. Return an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid several JVM calls per entry.
    apache = spark.sparkContext._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    return re.findall(
        r"/([\w.=-]+)[,}]", apache.commons.lang3.ArrayUtils.toString(paths)
    )


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the content of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a temporary file or folder to its final path so that it becomes visible to readers atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"cannot create {path}; is another job writing there?")
