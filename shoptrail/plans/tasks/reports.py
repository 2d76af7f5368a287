"""Jobs that run all or selected analysis tasks from the task table and store the results by task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.plans.sessions.summary import sample_by_hour
from shoptrail.plans.tasks import analyses
from shoptrail.plans.tasks.selection import TaskGroup, iter_task_groups
from shoptrail.session import run_concurrently
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sinks.results import Destination, ResultStore
from shoptrail.sources.schemas import ACTIONS, TASKS, USERS
from shoptrail.sources.tables import create_empty_df, read_table
from shoptrail.workspace import checkpoint_df

TASK_SUMMARY = TableSpec(
    "task_summary",
    "task_id bigint, sessions bigint, actions bigint, users bigint, avg_steps double, avg_duration_s double",
    ("task_id",),
)
TASK_SESSION_SHARES = TableSpec(
    "task_session_shares",
    "task_id bigint, measure string, bucket_from bigint, sessions bigint, share double",
    ("task_id", "measure", "bucket_from"),
)
TASK_SESSION_SAMPLE = TableSpec(
    "task_session_sample",
    "task_id bigint, start_hour timestamp, slot bigint, hour_sessions bigint, session_id string",
    ("task_id", "start_hour", "slot"),
)
TASK_TOP_CATEGORIES = TableSpec(
    "task_top_categories",
    "task_id bigint, category_id bigint, click_count bigint, order_count bigint, pay_count bigint, rank bigint",
    ("task_id", "category_id"),
)
TASK_TOP_SESSIONS = TableSpec(
    "task_top_sessions",
    "task_id bigint, category_id bigint, session_id string, click_count bigint, rank bigint",
    ("task_id", "category_id", "session_id"),
)
TASK_PAGE_CONVERSION = TableSpec(
    "task_page_conversion",
    "task_id bigint, from_page bigint, to_page bigint, hops bigint, views bigint, rate double",
    ("task_id", "from_page", "to_page"),
)

Analysis = Callable[[TaskGroup, DataFrame, DataFrame], DataFrame]


def _read_task_conditions(
    spark: SparkSession, source: str, task_ids: Sequence[int]
) -> DataFrame:
    conditions = read_table(spark, source, TASKS)
    return conditions.filter(col("task_id").isin(*task_ids)) if task_ids else conditions


def _load_actions_and_selection(
    spark: SparkSession, source: str, group: TaskGroup
) -> tuple[DataFrame, DataFrame]:
    actions = group.actions(read_table(spark, source, ACTIONS))
    return actions, group.select(actions, read_table(spark, source, USERS))


def _run_and_store_analysis(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int],
    destination: Destination,
    spec: TableSpec,
    analysis: Analysis,
) -> DataFrame:
    store = ResultStore(spark, destination)
    conditions = _read_task_conditions(spark, source, task_ids)
    for group in iter_task_groups(conditions):
        store.replace_tasks(
            spec,
            analysis(group, *_load_actions_and_selection(spark, source, group)),
            group.ids,
        )
    return store.read(spec).join(conditions, "task_id", "left_semi")


def filter_sessions(
    spark: SparkSession, source: str, task_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the sessions that match each task's conditions, with their action counts within its date range."""
    matched_sessions = create_empty_df(
        spark, "task_id bigint, session_id string, steps bigint"
    )
    for group in iter_task_groups(_read_task_conditions(spark, source, task_ids)):
        _, selection = _load_actions_and_selection(spark, source, group)
        matched_sessions = matched_sessions.union(
            group.sessions(selection).select(matched_sessions.columns)
        )
    return matched_sessions


def task_top_categories(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int] = (),
    destination: Destination = Destination(),
) -> DataFrame:
    """Rank the most popular categories in each task's selected sessions. A rerun overwrites the task's results."""

    def rank_categories(
        group: TaskGroup, actions: DataFrame, selection: DataFrame
    ) -> DataFrame:
        return analyses.rank_task_categories(
            group, analyses.select_category_actions(actions, selection)
        )

    return _run_and_store_analysis(
        spark, source, task_ids, destination, TASK_TOP_CATEGORIES, rank_categories
    )


def task_page_conversion(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int] = (),
    destination: Destination = Destination(),
) -> DataFrame:
    """Compute page-to-page conversion rates along each task's page flow, within its selected sessions."""
    return _run_and_store_analysis(
        spark,
        source,
        task_ids,
        destination,
        TASK_PAGE_CONVERSION,
        analyses.convert_task_flows,
    )


def task_session_shares(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int] = (),
    destination: Destination = Destination(),
) -> DataFrame:
    """Compute each task's session distribution by step count and by duration, including empty buckets."""

    def compute_distribution(
        group: TaskGroup, _: DataFrame, selection: DataFrame
    ) -> DataFrame:
        return analyses.compute_session_distribution(group, selection)

    return _run_and_store_analysis(
        spark, source, task_ids, destination, TASK_SESSION_SHARES, compute_distribution
    )


def task_top_sessions(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int] = (),
    destination: Destination = Destination(),
) -> DataFrame:
    """For each task, find the selected sessions with the most clicks in each of its top categories."""

    def rank_sessions(
        group: TaskGroup, actions: DataFrame, selection: DataFrame
    ) -> DataFrame:
        category_actions = checkpoint_df(
            analyses.select_category_actions(actions, checkpoint_df(selection))
        )
        categories = checkpoint_df(
            analyses.rank_task_categories(group, category_actions)
        )
        return analyses.rank_task_sessions(group, category_actions, categories)

    return _run_and_store_analysis(
        spark, source, task_ids, destination, TASK_TOP_SESSIONS, rank_sessions
    )


def _write_group_reports(
    store: ResultStore, source: str, group: TaskGroup, sample_percent: int, seed: int
) -> None:
    actions, selection = _load_actions_and_selection(store.spark, source, group)
    selection = checkpoint_df(selection)

    def save(spec: TableSpec, df: DataFrame) -> DataFrame:
        return store.replace_tasks(spec, df, group.ids)

    def save_sample() -> DataFrame:
        sample = sample_by_hour(
            group.sessions(selection), sample_percent, seed, ["task_id"], shortlist=True
        )
        return save(TASK_SESSION_SAMPLE, sample)

    def save_rankings() -> DataFrame:
        category_actions = checkpoint_df(
            analyses.select_category_actions(actions, selection)
        )
        categories = save(
            TASK_TOP_CATEGORIES, analyses.rank_task_categories(group, category_actions)
        )
        return save(
            TASK_TOP_SESSIONS,
            analyses.rank_task_sessions(group, category_actions, categories),
        )

    summary, *_ = run_concurrently(
        store.spark,
        lambda: checkpoint_df(analyses.summarize_tasks(group, actions, selection)),
        lambda: save(
            TASK_SESSION_SHARES, analyses.compute_session_distribution(group, selection)
        ),
        save_sample,
        save_rankings,
    )
    save(TASK_SUMMARY, summary)


def task_session_report(
    spark: SparkSession,
    source: str,
    task_ids: Sequence[int] = (),
    sample_percent: int = 10,
    seed: int = 0,
    rerun: bool = False,
    destination: Destination = Destination(),
) -> DataFrame:
    """Run the full session analysis for each task: distributions, a sample, top categories and their top sessions.

    Returns the task summaries. The summary is written last and acts as a completion marker, so an interrupted run
    resumes with only the pending tasks. With `rerun`, completed tasks are also recomputed and overwritten.
    """
    store = ResultStore(spark, destination)
    conditions = _read_task_conditions(spark, source, task_ids)
    pending_tasks = (
        conditions
        if rerun
        else conditions.join(store.read(TASK_SUMMARY), "task_id", "left_anti")
    )
    for group in iter_task_groups(pending_tasks):
        _write_group_reports(store, source, group, sample_percent, seed)
    return store.read(TASK_SUMMARY).join(conditions, "task_id", "left_semi")
