"""Upserts on plain Parquet, for clusters without a table format that supports MERGE.

Each write adds a folder of changed rows, partitioned by day, followed by a manifest listing the few active folders.
Writes are therefore atomic and never modify a file that a reader may need. Their cost depends only on the days they
affect, not on the length of the table's history.
"""

import uuid
from collections import Counter
from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, unix_date
from pyspark.sql.types import StructType

from shoptrail.functions.times import day_of
from shoptrail.operators.ranking import top_per_group
from shoptrail.sinks.daily_files import rebalance_by_day
from shoptrail.sinks.journal import Journal
from shoptrail.sources.folders import list_folder
from shoptrail.sources.tables import create_empty_df
from shoptrail.workspace import cached

# Tiered compaction: every 16th write compacts the previous 15, every 256th the previous 255, and every 4096th all of
# them. Only days spanning several of those folders are compacted, so an inactive day ends up in one and stays there.
WRITES_PER_MERGE = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key. A leading date or timestamp key column partitions the table by day.

    The latest row for each key is kept, unless `combine` specifies aggregate expressions to merge the rows.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    combine: tuple[str, ...] = ()


class _PartitionVersion(NamedTuple):
    """A day partition from a single write. `day` is the epoch day, or 0 for an unpartitioned table."""

    day: int
    version: int
    folder: str


def _select_parts_to_compact(
    version: int, parts: Sequence[_PartitionVersion]
) -> list[_PartitionVersion]:
    tier = sum(version % WRITES_PER_MERGE**power == 0 for power in (1, 2, 3))
    candidates = [
        part
        for part in parts
        if tier == 3 or part.version > version - WRITES_PER_MERGE**tier
    ]
    parts_per_day = Counter(part.day for part in candidates)
    return [part for part in candidates if parts_per_day[part.day] > 1]


class KeyedTable:
    """A table in `<folder>/<name>` with one row per key. Supports a single writer and concurrent readers.

    A write may include a `commit_id`, such as a micro-batch ID. Retrying the latest commit is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}"
        self._manifests = Journal(spark, f"{self.path}/_manifests")
        schema = StructType.fromDDL(spec.columns)
        self.columns = schema.fieldNames()
        self._key_type = schema[spec.key[0]].dataType.typeName() if spec.key else None

    def last_commit(self) -> str | None:
        """Return the commit ID of the latest write, if it has one."""
        return self._manifests.read(self._manifests.newest()).get("commit_id")

    def days(self) -> set[int]:
        """Return the epoch days of the table's partitions."""
        return {part.day for part in self._parts(self._manifests.newest())}

    def read(
        self,
        among: DataFrame | None = None,
        days: Container[int] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` or semi-joined with `among` on their shared key columns.

        If `before` is the latest commit ID, read the previous snapshot so that a replayed batch sees the same state.
        """
        parts = self._parts(
            self._manifests.newest()
            - (before is not None and before == self.last_commit())
        )
        join_keys = (
            [name for name in self.spec.key if name in among.columns]
            if among is not None and parts
            else []
        )
        if (
            days is None
            and self._key_type in ("date", "timestamp")
            and self.spec.key[0] in join_keys
        ):
            days = set(among.select(collect_set(self._day())).collect()[0][0])
        parts = [part for part in parts if days is None or part.day in days]
        rows = self._scan(parts)
        if join_keys:
            rows = rows.join(among.select(join_keys), join_keys, "left_semi")
        if len(parts) > len({part.day for part in parts}):
            rows = self._one_per_key(rows)
        return rows.filter("NOT _deleted").select(self.columns)

    def upsert(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        commit_id: str | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete keys that are in `replacing` but not in `rows`."""
        if commit_id and commit_id == self.last_commit():
            return
        version = self._manifests.newest() + 1
        parts = self._parts(version - 1)
        changes = self._stamp(rows.select(self.columns), version, deleted=False)
        if replacing is not None and parts:
            tombstones = self._stamp(
                replacing.select(*self.spec.key), version, deleted=True
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)

        if parts_to_compact := _select_parts_to_compact(version, parts):
            parts = [part for part in parts if part not in parts_to_compact]
            needs_tombstone = self._day().isin({part.day for part in parts})
            changes = self._one_per_key(
                changes.unionByName(self._scan(parts_to_compact))
            )
            changes = changes.filter(~col("_deleted") | needs_tombstone)
        self._write(rebalance_by_day(changes, self._day()), version, parts, commit_id)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, range-partitioning the files by key."""
        version = self._manifests.newest() + 1
        rows = rows.repartitionByRange(*self.spec.key) if self.spec.key else rows
        self._write(
            self._stamp(rows.select(self.columns), version, deleted=False),
            version,
            [],
            None,
        )

    def accumulate(self, increments: DataFrame, commit_id: str) -> None:
        """Add `increments`, which must be unique by key, to the stored totals. Retrying the commit is a no-op."""
        if not self.days():
            self.upsert(increments, commit_id=commit_id)
            return
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.columns
            if name not in self.spec.key
        ]
        with cached(increments):
            totals = (
                self.read(among=increments)
                .unionByName(increments)
                .groupBy(*self.spec.key)
                .agg(*sum_exprs)
            )
            self.upsert(totals, commit_id=commit_id)

    def superseded_folders(self) -> list[str]:
        """Return the folders no longer needed by new reads or replayed batches, for a retention policy to expire."""
        version = self._manifests.newest()
        active_folders = {
            part.folder
            for part in (*self._parts(version), *self._parts(max(version - 1, 0)))
        }
        older_folders = [
            name
            for name in list_folder(self.spark, self.path)
            if "v" < name < f"v{version:010d}"
        ]
        return [
            f"{self.path}/{name}"
            for name in sorted(older_folders)
            if name not in active_folders
        ]

    def _parts(self, version: int) -> list[_PartitionVersion]:
        return [
            _PartitionVersion(*part)
            for part in self._manifests.read(version).get("parts", [])
        ]

    def _day(self) -> Column:
        if self._key_type == "timestamp":
            return unix_date(day_of(self.spec.key[0]))
        return unix_date(self.spec.key[0]) if self._key_type == "date" else lit(0)

    @staticmethod
    def _stamp(rows: DataFrame, version: int, deleted: bool) -> DataFrame:
        return rows.selectExpr(
            "*", f"bigint({version}) AS _version", f"{deleted} AS _deleted"
        )

    def _scan(self, parts: Sequence[_PartitionVersion]) -> DataFrame:
        schema = f"{self.spec.columns}, _version bigint, _deleted boolean"
        paths = [f"{self.path}/{part.folder}/epoch_day={part.day}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        if self.spec.combine:
            agg_exprs = [
                *self.spec.combine,
                "max(_version) AS _version",
                "false AS _deleted",
            ]
            return rows.groupBy(*self.spec.key).agg(*map(expr, agg_exprs))
        return top_per_group(
            rows, self.spec.key, [desc("_version"), "_deleted"], 1, "_age"
        ).drop("_age")

    def _write(
        self,
        rows: DataFrame,
        version: int,
        retained_parts: Sequence[_PartitionVersion],
        commit_id: str | None,
    ) -> None:
        folder = f"v{version:010d}_{uuid.uuid4().hex[:8]}"
        rows = rows.withColumn("epoch_day", self._day()).sortWithinPartitions(
            "epoch_day", *self.spec.key[:1]
        )
        rows.write.partitionBy("epoch_day").parquet(f"{self.path}/{folder}")
        days = [
            name.partition("=")[2]
            for name in list_folder(self.spark, f"{self.path}/{folder}")
            if "=" in name
        ]
        parts = [
            *retained_parts,
            *(_PartitionVersion(int(day), version, folder) for day in days),
        ]
        self._manifests.write(version, {"commit_id": commit_id, "parts": parts})
