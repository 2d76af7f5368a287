"""Persistent blacklist, written to by blacklist filters, moderators and external systems."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.folders import list_folder
from shoptrail.sources.tables import create_empty_df

# `banned_from` is the arrival time at which a ban issued by a blacklist filter takes effect; null for other entries.
_ENTRY_SCHEMA = "user_id bigint, banned_from timestamp"


class Blacklist:
    """Blacklist stored in `<folder>/blacklist`, with one table per writer so none can overwrite another's entries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/blacklist"
        self._tables: dict[str, KeyedTable] = {}

    def entries_of(self, writer: str) -> KeyedTable:
        """Return the table that holds the entries of `writer`."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", writer, re.ASCII):
            raise ValueError(
                f"a writer's name must consist of letters, digits, '-' and '_', not {writer!r}"
            )
        if writer not in self._tables:
            self._tables[writer] = KeyedTable(
                self.spark, self.path, TableSpec(writer, _ENTRY_SCHEMA, ("user_id",))
            )
        return self._tables[writer]

    def add(self, writer: str, users: DataFrame) -> None:
        """Upsert `users` into the writer's table."""
        self.entries_of(writer).upsert(
            users.selectExpr("user_id", "timestamp(NULL) AS banned_from").distinct()
        )

    def withdraw(self, writer: str, users: DataFrame) -> None:
        """Delete `users` from the writer's table. They stay banned if another writer lists them."""
        self.entries_of(writer).upsert(
            create_empty_df(self.spark, _ENTRY_SCHEMA), replacing=users
        )

    def users(self, but_for: str | None = None) -> DataFrame:
        """Return the `user_id` of every current entry, excluding entries from the writer `but_for`."""
        writers = [
            name for name in list_folder(self.spark, self.path) if name != but_for
        ]
        entry_dfs = [self.entries_of(writer).read() for writer in writers]
        return reduce(
            DataFrame.union, entry_dfs, create_empty_df(self.spark, _ENTRY_SCHEMA)
        ).select("user_id")
