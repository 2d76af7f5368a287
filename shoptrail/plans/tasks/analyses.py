"""Session, category and page analyses, scoped to each task's selected rows.

Each function takes a task group with its `actions` and `selection`, or with the output of `select_category_actions`,
and returns results for all tasks in the group.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from shoptrail.defaults import DURATION_EDGES, STEP_EDGES
from shoptrail.functions.actions import get_category_clicks
from shoptrail.operators.distributions import session_shares
from shoptrail.operators.joins import skewed_join, split_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.plans.categories.popularity import (
    COUNTED_KINDS,
    by_popularity,
    count_categories,
)
from shoptrail.plans.pages.conversion import conversion_rates, is_flow_hop
from shoptrail.plans.pages.hops import page_hops, page_steps
from shoptrail.plans.tasks.selection import Task, TaskGroup
from shoptrail.workspace import checkpoint_df

TOP_CATEGORIES = 10
TOP_SESSIONS = 10

_SESSION_PERIOD_KEY = ["session_id", "period"]


def _get_padded_task_sessions(group: TaskGroup, selection: DataFrame) -> DataFrame:
    """Return each task's sessions plus one null row per task, so tasks without sessions still appear in aggregates."""
    duration_expr = "unix_seconds(end_time) - unix_seconds(start_time) AS duration_s"
    sessions = group.sessions(selection).selectExpr("*", duration_expr)
    return sessions.unionByName(
        group.id_rows(selection.sparkSession), allowMissingColumns=True
    )


def summarize_tasks(
    group: TaskGroup, actions: DataFrame, selection: DataFrame
) -> DataFrame:
    """Compute session, action and user counts per task, along with average session steps and duration."""
    session_metrics = (
        _get_padded_task_sessions(group, selection)
        .groupBy("task_id")
        .agg(
            expr("count(session_id) AS sessions"),
            expr("coalesce(sum(steps), 0) AS actions"),
            expr("avg(steps) AS avg_steps"),
            expr("avg(duration_s) AS avg_duration_s"),
        )
    )
    multi_user_sessions = selection.filter("NOT one_user").select(
        *_SESSION_PERIOD_KEY, "tasks"
    )
    multi_user_masks = skewed_join(
        actions.select(*_SESSION_PERIOD_KEY, "user_id").distinct(),
        multi_user_sessions,
        _SESSION_PERIOD_KEY,
    ).select("user_id", "tasks")
    user_masks = (
        selection.filter("one_user")
        .selectExpr("first_user AS user_id", "tasks")
        .unionByName(multi_user_masks)
    )
    task_users = group.per_task(
        user_masks.groupBy("user_id").agg(expr("bit_or(tasks) AS tasks"))
    )
    user_counts = task_users.groupBy("task_id").agg(expr("count(*) AS users"))
    return session_metrics.join(user_counts, "task_id", "left").fillna(0, ["users"])


def compute_session_distribution(group: TaskGroup, selection: DataFrame) -> DataFrame:
    """Compute a session histogram per task for each `measure`: steps and duration_s."""
    shares = (
        _get_padded_task_sessions(group, selection)
        .groupBy("task_id")
        .agg(
            session_shares("steps", STEP_EDGES).alias("steps"),
            session_shares("duration_s", DURATION_EDGES).alias("duration_s"),
        )
    )
    measures = shares.unpivot("task_id", ["steps", "duration_s"], "measure", "buckets")
    return measures.selectExpr("task_id", "measure", "inline(buckets)")


def select_category_actions(actions: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the selected sessions' clicks, orders and payments, with their categories and `tasks` bitmask.

    Pre-aggregating by session and category would not reduce the row count enough to justify the extra shuffle.
    """
    category_actions = actions.filter(col("kind").isin(*COUNTED_KINDS.values()))
    category_actions = category_actions.select(
        *_SESSION_PERIOD_KEY,
        "kind",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    )
    # The session id and category lists make each row use about twice the memory of a narrow numeric row.
    return split_join(
        category_actions,
        selection.select(*_SESSION_PERIOD_KEY, "tasks", "whole"),
        _SESSION_PERIOD_KEY,
        weight=2,
    )


def rank_task_categories(group: TaskGroup, category_actions: DataFrame) -> DataFrame:
    """Rank the most popular categories in each task's rows, including those outside its category filter."""
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in COUNTED_KINDS]
    category_counts = (
        group.per_task(count_categories(category_actions, ["tasks"]))
        .groupBy("task_id", "category_id")
        .agg(*sum_exprs)
    )
    return top_per_group(category_counts, ["task_id"], by_popularity(), TOP_CATEGORIES)


def rank_task_sessions(
    group: TaskGroup, category_actions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank each task's sessions by click count within each of its top `categories`."""
    # Safe to broadcast: at most TOP_CATEGORIES rows per task, and the group size is bounded.
    top_categories = broadcast(categories.select("task_id", "category_id"))
    partial_counts = (
        get_category_clicks(category_actions)
        .join(top_categories, "category_id", "left_semi")
        .groupBy(*_SESSION_PERIOD_KEY, "tasks", "whole", "category_id")
        .agg(expr("count(*) AS click_count"))
    )
    click_counts = group.per_task_session(
        partial_counts, [expr("sum(click_count) AS click_count")], ["category_id"]
    )
    click_counts = click_counts.join(
        top_categories, ["task_id", "category_id"], "left_semi"
    )
    return top_per_group(
        click_counts,
        ["task_id", "category_id"],
        [desc("click_count"), "session_id"],
        TOP_SESSIONS,
    )


def convert_task_flows(
    group: TaskGroup, actions: DataFrame, selection: DataFrame
) -> DataFrame:
    """Compute page-to-page conversion rates along each task's page flow.

    Date filters truncate sessions, which changes which rows are adjacent. Tasks with the same date range see the
    same sequence, so each session is sorted once per distinct range rather than once per task.
    """
    session_masks = checkpoint_df(
        selection.groupBy("session_id").agg(expr("bit_or(tasks) AS selecting"))
    )
    date_range_masks = ", ".join(
        f"selecting & period & {mask}L"
        for mask in group.bits_by(Task.date_condition).values()
    )
    steps = (
        page_steps(actions, "period")
        .join(session_masks)
        .apply(
            lambda df: df.selectExpr(
                "*", f"explode(array({date_range_masks})) AS tasks"
            ).filter("tasks != 0")
        )
        .split_by("tasks")
    )
    transitions = (
        page_hops(steps)
        .groupBy("tasks", "from_page", "to_page")
        .agg(expr("sum(hops) AS hops"))
    )
    flow_predicates = [
        (col("task_id") == task.task_id) & is_flow_hop(task.page_flow or ())
        for task in group.tasks
    ]

    flow_pages = sorted({page for task in group.tasks for page in task.page_flow or ()})
    views = (
        actions.filter(col("page_id").isin(flow_pages))
        .groupBy(*_SESSION_PERIOD_KEY, "page_id")
        .count()
        .join(session_masks.hint("shuffle_hash"), "session_id")
        .selectExpr(
            "selecting & period AS tasks", "page_id AS from_page", "count AS views"
        )
    )
    return conversion_rates(
        group.per_task(transitions).filter(reduce(or_, flow_predicates)),
        group.per_task(views),
        ["task_id"],
    )
