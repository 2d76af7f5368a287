"""Rollup tables maintained by incremental loads.

A load is a range of ingestion dates, processed once those dates are complete. It writes only its own partial
aggregates, which the table merges with those of other loads on read or during compaction, so no load rereads an
earlier one. The commit id records the merged dates, so none is merged twice and an interrupted run can resume.
"""

import datetime
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.actions import (
    DAY_PARTITION_COLUMN,
    filter_valid_dates,
    decode_actions,
    in_date_range,
    filter_by_date_range,
    filter_valid_session_actions,
    kind_counts,
    filter_valid_times,
)
from shoptrail.functions.times import day_of
from shoptrail.plans.categories.popularity import COUNTED_KINDS, category_events
from shoptrail.sinks.keyed_table import KeyedTable, TableSpec
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import read_table
from shoptrail.workspace import resolve_output_folder

# Start and end dates, both inclusive.
LoadRange = tuple[datetime.date, datetime.date]


@dataclass(frozen=True)
class Rollup:
    """A spec for a table whose rows can be merged by key, and the function that aggregates a load's actions for it."""

    spec: TableSpec
    summarize: Callable[[DataFrame], DataFrame]


def _aggregate_sessions(actions: DataFrame) -> DataFrame:
    first_action = "min(struct(action_time, page_id))"
    last_action = "max(struct(action_time, page_id))"
    return (
        filter_valid_session_actions(actions)
        .groupBy("session_id")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr(f"{first_action}.action_time AS start_time"),
            expr(f"{last_action}.action_time AS end_time"),
            expr("count(*) AS steps"),
            expr(f"{first_action}.page_id AS entry_page"),
            expr(f"{last_action}.page_id AS exit_page"),
        )
    )


def _aggregate_daily_categories(actions: DataFrame) -> DataFrame:
    events = category_events(
        filter_valid_times(actions).withColumn("action_day", day_of("action_time"))
    )
    late_count = expr("count_if(date > action_day) AS late_count")
    return events.groupBy("action_day", "category_id").agg(
        *kind_counts(**COUNTED_KINDS), late_count
    )


SESSIONS = Rollup(
    TableSpec(
        "sessions",
        "session_id string, first_date date, last_date date, start_time timestamp, end_time timestamp, steps bigint,"
        " entry_page bigint, exit_page bigint",
        ("session_id",),
        (
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "min(start_time) AS start_time",
            "max(end_time) AS end_time",
            "sum(steps) AS steps",
            "min(struct(start_time, entry_page)).entry_page AS entry_page",
            "max(struct(end_time, exit_page)).exit_page AS exit_page",
        ),
    ),
    _aggregate_sessions,
)
DAILY_CATEGORIES = Rollup(
    TableSpec(
        "daily_categories",
        "action_day date, category_id bigint, click_count bigint, order_count bigint, pay_count bigint,"
        " late_count bigint",
        ("action_day", "category_id"),
        tuple(f"sum({name}) AS {name}" for name in (*COUNTED_KINDS, "late_count")),
    ),
    _aggregate_daily_categories,
)


def _merge_date_ranges(loads: Iterable[LoadRange]) -> list[LoadRange]:
    """Merge overlapping and adjacent date ranges."""
    ranges = []
    for start, end in sorted(loads):
        if ranges and (start - ranges[-1][1]).days <= 1:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], end))
        else:
            ranges.append((start, end))
    return ranges


class IncrementalTable:
    """An incrementally loaded rollup table stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str, rollup: Rollup):
        self.rollup = rollup
        self.table = KeyedTable(spark, folder, rollup.spec)

    def merged_ranges(self) -> list[LoadRange]:
        """Return the date ranges already merged into the table."""
        return [
            tuple(map(datetime.date.fromisoformat, bounds))
            for bounds in json.loads(self.table.last_commit() or "[]")
        ]

    def _unmerged(self, raw_actions: DataFrame) -> DataFrame:
        for start, end in self.merged_ranges():
            raw_actions = raw_actions.filter(
                ~in_date_range(
                    str(start),
                    str(end),
                    (
                        DAY_PARTITION_COLUMN
                        if DAY_PARTITION_COLUMN in raw_actions.columns
                        else "date"
                    ),
                )
            )
        return raw_actions

    def merge_loads(self, raw_actions: DataFrame, *loads: LoadRange) -> None:
        """Aggregate and upsert each load in order, skipping dates that are already merged."""
        if any(earlier[1] >= later[0] for earlier, later in pairwise(loads)) or any(
            start > end for start, end in loads
        ):
            raise ValueError(
                f"loads must be in order and must not overlap, got {loads}"
            )
        for start, end in loads:
            new_actions = filter_by_date_range(
                self._unmerged(raw_actions), str(start), str(end)
            )
            commit_id = json.dumps(
                _merge_date_ranges([*self.merged_ranges(), (start, end)]), default=str
            )
            self.table.upsert(
                self.rollup.summarize(filter_valid_dates(decode_actions(new_actions))),
                commit_id=commit_id,
            )

    def catch_up(self, raw_actions: DataFrame, loads: int) -> DataFrame:
        """Merge all pending dates, split evenly into at most `loads` batches, and return the updated table."""
        if loads < 1:
            raise ValueError(f"at least one load is needed, got {loads}")
        pending_dates_df = (
            filter_valid_dates(decode_actions(self._unmerged(raw_actions)))
            .select("date")
            .distinct()
        )
        pending_dates = sorted(row.date for row in pending_dates_df.collect())
        boundaries = sorted(
            {len(pending_dates) * index // loads for index in range(loads + 1)}
        )
        self.merge_loads(
            raw_actions,
            *[
                (pending_dates[start], pending_dates[end - 1])
                for start, end in pairwise(boundaries)
            ],
        )
        return self.table.read()


def _run_incremental_load(
    spark: SparkSession,
    source: str,
    rollup: Rollup,
    end_date: str | None,
    loads: int,
    output: str | None,
) -> DataFrame:
    raw_actions = filter_by_date_range(
        read_table(spark, source, ACTIONS), None, end_date
    )
    return IncrementalTable(
        spark, resolve_output_folder(spark, output), rollup
    ).catch_up(raw_actions, loads)


def session_table_merge(
    spark: SparkSession,
    source: str,
    end_date: str | None = None,
    loads: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge new dates up to `end_date` into the session table, extending sessions that span loads."""
    return _run_incremental_load(spark, source, SESSIONS, end_date, loads, output)


def category_daily_merge(
    spark: SparkSession,
    source: str,
    end_date: str | None = None,
    loads: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Incrementally maintain category counts by event date, updating earlier days with late-arriving data."""
    return _run_incremental_load(
        spark, source, DAILY_CATEGORIES, end_date, loads, output
    )
