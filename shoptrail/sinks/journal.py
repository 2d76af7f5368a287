"""A small versioned record, stored as immutable, sequentially numbered files."""

import json
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

from shoptrail.sources.folders import exists, publish, read_file, write_file


class Journal:
    """A JSON record stored in a folder as versions 1, 2, ... Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0
        self.read = lru_cache(maxsize=2)(self._read)

    def newest(self) -> int:
        """Return the latest version, or 0. Exponential search from the last known version avoids a folder listing."""
        version, step = self._known, 1
        while exists(self._spark, self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * exists(self._spark, self._path(version + step))
        self._known = version
        return version

    def write(self, version: int, record: dict) -> None:
        """Write `record` as the next version."""
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        write_file(self._spark, temp_path, json.dumps(record).encode())
        publish(self._spark, temp_path, self._path(version))

    def _read(self, version: int) -> dict:
        return (
            json.loads(read_file(self._spark, self._path(version))) if version else {}
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
