import pytest

from shoptrail import jobs
from shoptrail.plans.tasks import reports
from shoptrail.sinks.results import Destination, ResultStore
from tests.made_up import make_action, generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_reference_sql,
    job_name,
    run_duckdb_query,
    rows,
    to_sorted_rows,
    count_shuffled_rows,
)


def test_filter_sessions_handles_more_tasks_than_fit_in_one_pass(spark, tmp_path):
    tasks = [
        {"task_id": -i, "category_ids": f"{i % 13}", "city": f"{i % 6}"}
        for i in range(66)
    ]
    source = write_tables(
        tmp_path, **generate_edge_case_tables() | {"task_conditions": tasks}
    )
    assert_matches_reference_sql(
        jobs.filter_sessions(spark, source), jobs.filter_sessions, source
    )


def test_rerun_replaces_only_selected_tasks_even_with_empty_result(
    spark, odd_shop, tmp_path
):
    destination = Destination(output=str(tmp_path))
    initial_rows = rows(jobs.task_top_categories(spark, odd_shop, [0, 10], destination))
    assert {row[0] for row in initial_rows} == {0, 10}

    no_match_source = write_tables(
        tmp_path / "source",
        **generate_edge_case_tables()
        | {"task_conditions": [{"task_id": 0, "city": "404"}]},
    )
    assert jobs.task_top_categories(
        spark, no_match_source, destination=destination
    ).isEmpty()
    assert rows(ResultStore(spark, destination).read(reports.TASK_TOP_CATEGORIES)) == [
        r for r in initial_rows if r[0] == 10
    ]


def test_failed_report_resumes_only_pending_tasks(
    spark, odd_shop, tmp_path, monkeypatch
):
    destination = Destination(output=str(tmp_path))
    original_replace_tasks = ResultStore.replace_tasks
    summary_calls = []

    def fail_before_second_summary_write(store, spec, result_df, task_ids):
        if spec is reports.TASK_SUMMARY:
            summary_calls.append(sorted(task_ids))
            if len(summary_calls) == 2:
                raise RuntimeError("made-up failure")
        return original_replace_tasks(store, spec, result_df, task_ids)

    monkeypatch.setattr(ResultStore, "replace_tasks", fail_before_second_summary_write)
    assert (
        jobs.task_session_report(
            spark, odd_shop, [0, 50], destination=destination
        ).count()
        == 2
    )
    with pytest.raises(RuntimeError, match="made-up failure"):
        jobs.task_session_report(spark, odd_shop, destination=destination)
    summary_df = jobs.task_session_report(spark, odd_shop, destination=destination)

    assert summary_calls[-1] == [10, 20, 30, 40, 60]
    assert_matches_reference_sql(summary_df, jobs.task_session_report, odd_shop)
    store = ResultStore(spark, destination)
    assert_matches_reference_sql(
        store.read(reports.TASK_SESSION_SHARES), jobs.task_session_shares, odd_shop
    )
    assert_matches_reference_sql(
        store.read(reports.TASK_TOP_CATEGORIES), jobs.task_top_categories, odd_shop
    )
    assert_matches_reference_sql(
        store.read(reports.TASK_TOP_SESSIONS), jobs.task_top_sessions, odd_shop
    )
    sample_sizes_sql = """
        SELECT task_id, date_trunc('hour', start), (count(*) + 9) // 10
        FROM (SELECT task_id, min(ts) AS start FROM task_rows WHERE ts IS NOT NULL GROUP BY task_id, session_id)
        GROUP BY ALL
    """
    sample_df = store.read(reports.TASK_SESSION_SAMPLE)
    assert rows(sample_df.groupBy("task_id", "start_hour").count()) == to_sorted_rows(
        run_duckdb_query(odd_shop, sample_sizes_sql)
    )


def test_report_does_not_shuffle_all_sessions_per_task(spark, tmp_path, monkeypatch):
    def spy_replace_tasks(store, spec, result_df, task_ids):
        shuffled_row_counts[spec] = count_shuffled_rows(result_df)
        return original_replace_tasks(store, spec, result_df, task_ids)

    shuffled_row_counts = {}
    original_replace_tasks = ResultStore.replace_tasks
    monkeypatch.setattr(ResultStore, "replace_tasks", spy_replace_tasks)
    actions = [
        make_action(f"s{i}", "2019-06-05 10:00:00", click_category_id=1)
        for i in range(2000)
    ]
    tasks = [{"task_id": i} for i in range(5)]
    jobs.task_session_report(
        spark, write_tables(tmp_path, user_visit_action=actions, task_conditions=tasks)
    )
    assert (
        shuffled_row_counts[reports.TASK_SESSION_SHARES] < 200
        and shuffled_row_counts[reports.TASK_TOP_CATEGORIES] < 200
    )
    assert 2000 <= shuffled_row_counts[reports.TASK_TOP_SESSIONS] < 3000
    assert shuffled_row_counts[reports.TASK_SESSION_SAMPLE] < 5 * 2000


def test_report_handles_truncated_and_multi_user_sessions_null_ids_and_duplicate_tasks(
    spark, tmp_path
):
    def make_click(session_id, action_time, user_id):
        return make_action(
            session_id, action_time, user_id=user_id, click_category_id=7
        )

    actions = [
        make_click("cut", "2019-06-05 23:59:50", 1),
        make_click("cut", "2019-06-06 00:00:10", 2),
        *[
            make_click("shared", "2019-06-05 10:00:00", user_id)
            for user_id in (1, 3, 3)
        ],
        make_click("", "2019-06-06 10:00:00", None),
        make_click(None, "2019-06-06 10:00:00", 4),
        make_action("untimed", None, user_id=5),
    ]
    duplicate_task = {"task_id": 3, "start_date": "2019-06-06"}
    tasks = [
        {"task_id": 1},
        {"task_id": 2, "end_date": "2019-06-05"},
        duplicate_task,
        duplicate_task,
    ]
    source = write_tables(
        tmp_path / "source", user_visit_action=actions, task_conditions=tasks
    )
    destination = Destination(output=str(tmp_path / "output"))

    summary_df = jobs.task_session_report(spark, source, destination=destination)
    assert rows(summary_df) == [
        (1, 4, 7, 5, 1.75, 20 / 3),
        (2, 2, 4, 2, 2, 0),
        (3, 2, 4, 4, 2, 0),
    ]
    top_sessions_df = ResultStore(spark, destination).read(reports.TASK_TOP_SESSIONS)
    assert rows(
        top_sessions_df.select("task_id", "rank", "session_id", "click_count")
    ) == [
        (1, 1, "shared", 3),
        (1, 2, "cut", 2),
        (1, 3, "", 1),
        (2, 1, "shared", 3),
        (2, 2, "cut", 1),
        (3, 1, "", 2),
        (3, 2, "cut", 2),
    ]


@pytest.mark.parametrize(
    "job", [jobs.task_top_categories, jobs.task_top_sessions], ids=job_name
)
def test_skewed_sessions_match_reference_sql(
    spark, odd_shop, hot_groups, small_tasks, job
):
    assert_matches_reference_sql(job(spark, odd_shop), job, odd_shop)
