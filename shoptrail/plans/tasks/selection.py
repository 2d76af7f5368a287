"""Analysis task definitions and session selection.

A task considers only the actions within its date range. A session matches if those actions include a registered
user who meets all user conditions, an allowed city, an allowed keyword and an allowed category. Each of the four
may come from a different row. The task then covers all of that session's rows within the date range.

Tasks are job parameters rather than data, so they are compiled into predicates instead of being joined to every action.
Each task in a `TaskGroup` is assigned one bit of a bigint bitmask, so one clickstream scan serves the whole group.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, when

from shoptrail.functions.actions import decode_actions, filter_by_date_range
from shoptrail.functions.lists import parse_ids, parse_words

TASKS_PER_PASS = 63


def _to_sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to prevent SQL injection from analyst input."""
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{int(value)}L"
    )


def _build_in_predicate(column: str, allowed_values: Sequence[str | int] | None) -> str:
    return (
        f"{column} IN ({', '.join(map(_to_sql_literal, allowed_values))})"
        if allowed_values
        else ""
    )


def _build_range_predicate(
    column: str, low: str | int | None, high: str | int | None
) -> str:
    bounds = ((">=", low), ("<=", high))
    return _combine_predicates(
        *[
            f"{column} {op} {_to_sql_literal(bound)}"
            for op, bound in bounds
            if bound not in (None, "")
        ]
    )


def _combine_predicates(*predicates: str) -> str:
    return " AND ".join(filter(None, predicates))


@dataclass(frozen=True)
class Task:
    """An analysis request. Conditions that are None or empty are ignored; bounds are inclusive."""

    task_id: int
    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: Sequence[str] | None = None
    gender: str | None = None
    city_ids: Sequence[int] | None = None
    keywords: Sequence[str] | None = None
    category_ids: Sequence[int] | None = None
    page_flow: Sequence[int] | None = None

    def date_condition(self) -> str:
        """Return the SQL predicate on a raw action's date, or an empty string if neither bound is set."""
        return _build_range_predicate("date", self.start_date, self.end_date)

    def user_condition(self) -> str:
        """Return the SQL predicate on registered users, or an empty string if all users match, registered or not."""
        return _combine_predicates(
            _build_range_predicate("age", self.start_age, self.end_age),
            _build_in_predicate("professional", self.professionals),
            _build_in_predicate("gender", [self.gender] if self.gender else None),
        )


class TaskGroup:
    """A batch of tasks evaluated together. Each task's results are independent of the others."""

    def __init__(self, tasks: Sequence[Task]):
        if not 0 < len(tasks) <= TASKS_PER_PASS:
            raise ValueError(
                f"a group holds 1 to {TASKS_PER_PASS} tasks, got {len(tasks)}"
            )
        self.tasks = list(tasks)
        self.ids = [task.task_id for task in tasks]

    def bits_by(self, build_predicate: Callable[[Task], str]) -> dict[str, int]:
        """Map each distinct predicate to the bitmask of the tasks that share it."""
        masks = defaultdict(int)
        for bit, task in enumerate(self.tasks):
            masks[build_predicate(task) or "true"] |= 1 << bit
        return masks

    def _mask(self, build_predicate: Callable[[Task], str]) -> Column:
        return expr(
            " | ".join(
                f"if({predicate}, {mask}L, 0L)"
                for predicate, mask in self.bits_by(build_predicate).items()
            )
        )

    def actions(self, raw_actions: DataFrame) -> DataFrame:
        """Decode the rows any task may use and add `period`, the bitmask of tasks whose date range includes the row."""
        date_predicate = " OR ".join(
            f"({predicate})" for predicate in self.bits_by(Task.date_condition)
        )
        start_dates, end_dates = zip(
            *[(task.start_date or "", task.end_date or "") for task in self.tasks]
        )
        filtered_actions = filter_by_date_range(
            raw_actions, min(start_dates), max(end_dates) if all(end_dates) else None
        )
        filtered_actions = filtered_actions.filter(
            f"session_id IS NOT NULL AND ({date_predicate})"
        )
        return decode_actions(
            filtered_actions, self._mask(Task.date_condition).alias("period")
        )

    def select(self, actions: DataFrame, users: DataFrame) -> DataFrame:
        """Return one row per matching session and `period`, with its `tasks` bitmask, step count and time range.

        `whole` is true if the session has only one period; `one_user` if all the period's rows belong to `first_user`.
        """
        filter_masks = {
            "city_ok": self._mask(
                lambda task: _build_in_predicate("city_id", task.city_ids)
            ),
            "keyword_ok": self._mask(
                lambda task: _build_in_predicate("search_keyword", task.keywords)
            ),
            "category_ok": self._mask(
                lambda task: _build_in_predicate("click_category_id", task.category_ids)
            ),
        }
        session_users = actions.groupBy("session_id", "period", "user_id").agg(
            expr("count(*) AS steps"),
            expr("min(action_time) AS start_time"),
            expr("max(action_time) AS end_time"),
            *[bit_or(mask).alias(name) for name, mask in filter_masks.items()],
        )
        user_masks = users.select(
            "user_id", self._mask(Task.user_condition).alias("user_ok")
        )
        no_user_filter_mask = self.bits_by(Task.user_condition)["true"]
        session_periods = (
            session_users.join(user_masks, "user_id", "left")
            .groupBy("session_id", "period")
            .agg(
                *_build_session_aggregates(),
                expr("count(*) = 1 AS one_user"),
                expr("min(user_id) AS first_user"),
                expr(f"bit_or(coalesce(user_ok, {no_user_filter_mask}L)) AS user_ok"),
                *[expr(f"bit_or({name}) AS {name}") for name in filter_masks],
            )
        )
        match_mask_expr = " & ".join(
            f"bit_or({name} & period) OVER (PARTITION BY session_id)"
            for name in ("user_ok", *filter_masks)
        )
        selection = session_periods.selectExpr(
            "session_id",
            "period",
            f"period & {match_mask_expr} AS tasks",
            "steps",
            "start_time",
            "end_time",
            "count(*) OVER (PARTITION BY session_id) = 1 AS whole",
            "one_user",
            "first_user",
        )
        return selection.filter("tasks != 0")

    def per_task(self, df: DataFrame) -> DataFrame:
        """Explode the `tasks` bitmask into one row per `task_id`. Pre-aggregate the input where possible."""
        task_id_exprs = ", ".join(
            f"if(getbit(tasks, {bit}) = 1, {_to_sql_literal(task_id)}, NULL)"
            for bit, task_id in enumerate(self.ids)
        )
        return (
            df.selectExpr(f"explode(array({task_id_exprs})) AS task_id", "*")
            .filter("task_id IS NOT NULL")
            .drop("tasks")
        )

    def per_task_session(
        self,
        session_periods: DataFrame,
        agg_exprs: Sequence[Column],
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Roll up rows keyed by session, period and `group_cols` into one row per task, session and `group_cols`.

        `agg_exprs` aggregate across a session's periods and must preserve the column names. Single-period (`whole`)
        sessions skip the aggregation and its shuffle, unless the group has duplicate task ids.
        """
        skip_aggregation = col("whole") & lit(len(set(self.ids)) == len(self.ids))
        aggregated = (
            self.per_task(session_periods.filter(~skip_aggregation))
            .groupBy("task_id", "session_id", *group_cols)
            .agg(*agg_exprs)
        )
        return (
            self.per_task(session_periods.filter(skip_aggregation))
            .select(aggregated.columns)
            .unionByName(aggregated)
        )

    def sessions(self, selection: DataFrame) -> DataFrame:
        """Roll up the `select` output to one row per task and session, with `steps`, `start_time` and `end_time`."""
        return self.per_task_session(selection, _build_session_aggregates())

    def id_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per `task_id`, for reports that include tasks with no matching sessions."""
        return self.per_task(spark.sql("SELECT -1L AS tasks"))


def _build_session_aggregates() -> list[Column]:
    return [
        expr("sum(steps) AS steps"),
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
    ]


def parse_tasks(conditions: DataFrame) -> Iterator[Task]:
    """Parse raw conditions into tasks. Non-numeric ages and lists with no valid elements are ignored."""
    age_cols = [
        when(col(name).rlike(r"\A[0-9]{1,18}\z"), col(name).try_cast("bigint")).alias(
            name
        )
        for name in ("start_age", "end_age")
    ]
    parsed = conditions.select(
        "task_id",
        "start_date",
        "end_date",
        *age_cols,
        parse_words("professionals").alias("professionals"),
        "gender",
        parse_ids("city").alias("city_ids"),
        parse_words("keywords").alias("keywords"),
        parse_ids("category_ids").alias("category_ids"),
        parse_ids("target_page_flow").alias("page_flow"),
    )
    return (Task(**row.asDict()) for row in parsed.toLocalIterator())


def iter_task_groups(conditions: DataFrame) -> Iterator[TaskGroup]:
    """Lazily yield groups of up to `TASKS_PER_PASS` tasks."""
    tasks = parse_tasks(conditions)
    while batch := list(islice(tasks, TASKS_PER_PASS)):
        yield TaskGroup(batch)
