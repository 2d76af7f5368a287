"""Result tables for batch reports. Rows are tagged with a task ID, and each task overwrites only its own rows."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.sinks.jdbc import Database, replace_task_rows
from shoptrail.sinks.journal import Journal
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.workspace import resolve_output_folder


@dataclass(frozen=True)
class Destination(Database):
    """Output location for a report's result tables. Rows are also copied to a database if one is configured.

    output: output folder for the tables; defaults to a new folder inside the shared folder
    task_id: ID of this run; defaults to a new ID, or that of an unfinished run with the same parameters
    """

    output: str | None = None
    task_id: str | None = None


class ResultStore:
    """Reads and writes the result tables at a destination."""

    def __init__(self, spark: SparkSession, destination: Destination):
        self.spark = spark
        self.destination = destination
        self.folder = resolve_output_folder(spark, destination.output)

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the rows of all tasks."""
        return KeyedTable(self.spark, self.folder, spec).read()

    def replace_tasks(
        self, spec: TableSpec, rows: DataFrame, task_ids: Sequence[int | str]
    ) -> DataFrame:
        """Replace all existing rows for `task_ids` with `rows` and return the stored result."""
        table = KeyedTable(self.spark, self.folder, spec)
        task_filter = col("task_id").isin(list(task_ids))
        table.upsert(rows, replacing=table.read().filter(task_filter))
        stored_df = table.read().filter(task_filter)
        if self.destination.jdbc_url:
            replace_task_rows(stored_df, self.destination, spec.name, task_ids)
        return stored_df

    @contextmanager
    def run(self, *parameters: object) -> Iterator[str]:
        """Yield the task ID for a run. The run counts as finished when the block exits without an error."""
        if self.destination.task_id:
            yield self.destination.task_id
            return
        journal = Journal(
            self.spark,
            f"{self.folder}/_runs/{uuid.uuid5(uuid.NAMESPACE_OID, repr(parameters))}",
        )
        if not (task_id := journal.read(journal.newest()).get("started")):
            journal.write(
                journal.newest() + 1, {"started": (task_id := str(uuid.uuid4()))}
            )
        yield task_id
        journal.write(journal.newest() + 1, {"finished": task_id})

    def save(self, spec: TableSpec, rows: DataFrame, task_id: str) -> DataFrame:
        """Save one result of a run under `task_id` and return the stored rows without the `task_id` column."""
        return self.replace_tasks(
            spec, rows.withColumn("task_id", lit(task_id)), [task_id]
        ).drop("task_id")

    def save_run(
        self, spec: TableSpec, rows: DataFrame, parameters: Sequence[object]
    ) -> DataFrame:
        """Save the output of a run that produces a single result table."""
        with self.run(spec.name, *parameters) as task_id:
            return self.save(spec, rows, task_id)
