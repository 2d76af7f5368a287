"""Shared storage for job checkpoints and for outputs that have no explicit path."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from shoptrail.session import is_local_mode

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/shoptrail-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set; otherwise log and return a new scratch path."""
    if output:
        return output.rstrip("/")
    folder = new_scratch_path(spark)
    log.info("no output folder was named, so the job's tables go to %s", folder)
    return folder


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder. The result has no lineage and survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, Row]:
    """Checkpoint `rows` and return the result together with a row of the given aggregates computed over it."""
    checkpointed_df = checkpoint_df(rows)
    return checkpointed_df, checkpointed_df.selectExpr(*agg_exprs).collect()[0]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint_df`, but through Parquet so that Spark has accurate size statistics.

    A checkpoint inherits the size estimate of its query plan. In iterative self-joins, these estimates multiply
    until query planning takes longer than execution.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
