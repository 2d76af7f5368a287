"""Set up the executors' Python workers to run the operators."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.sources.folders import write_file
from shoptrail.workspace import get_shared_folder

# With Spark's default limit, a batch of documents and its larger output can use hundreds of megabytes.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"

_ARCHIVE_PREFIX = "shoptrail-code-"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to all executors, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    if not any(_ARCHIVE_PREFIX in path for path in spark.sparkContext.listFiles):
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark).rstrip('/')}/{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
