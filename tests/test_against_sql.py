"""Check that every deterministic job matches its reference SQL."""

import pytest

from shoptrail import jobs
from shoptrail.plain_sql import has_plain_sql
from tests.support import (
    assert_matches_reference_sql,
    make_test_params,
    job_name,
    run_reference_sql,
)

JOBS_WITHOUT_DATABASE = [
    job for job in jobs.JOBS if job is not jobs.category_ranking_export
]
JOBS_WITH_REFERENCE_SQL = [job for job in jobs.JOBS if has_plain_sql(job)]
JOBS_SORTING_WITHIN_GROUPS = [
    jobs.page_transitions,
    jobs.top_page_paths,
    jobs.frequent_page_sequences,
    jobs.search_keyword_performance,
    jobs.task_page_conversion,
    jobs.product_click_rank,
    jobs.ad_order_attribution,
    jobs.ad_rapid_clickers,
    jobs.ad_area_hoppers,
    jobs.order_payment_reconciliation,
]
JOBS_COUNTING_DUPLICATES = [
    jobs.action_quality_report,
    jobs.compact_actions,
    jobs.ad_impression_match,
    jobs.unpaid_order_alerts,
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL, ids=job_name)
def test_matches_sql_on_edge_case_rows(spark, odd_shop, job):
    assert run_reference_sql(job, odd_shop).num_rows > 0
    assert_matches_reference_sql(job(spark, odd_shop), job, odd_shop)


@pytest.mark.parametrize("job", JOBS_SORTING_WITHIN_GROUPS, ids=job_name)
def test_matches_sql_with_skewed_groups(spark, odd_shop, hot_groups, monkeypatch, job):
    monkeypatch.setattr("shoptrail.operators.patterns.SHORT_SEQUENCE", 3)
    monkeypatch.setattr("shoptrail.operators.patterns.SLICES_PER_MERGE", 8)
    assert_matches_reference_sql(job(spark, odd_shop), job, odd_shop)


@pytest.mark.parametrize("job", JOBS_COUNTING_DUPLICATES, ids=job_name)
def test_matches_sql_across_many_partitions(
    spark, odd_shop, hot_groups, small_tasks, job
):
    assert_matches_reference_sql(job(spark, odd_shop), job, odd_shop)


@pytest.mark.parametrize(
    "job", make_test_params(JOBS_WITH_REFERENCE_SQL, usually=4), ids=job_name
)
def test_matches_sql_on_sample_data(spark, shop, job):
    assert_matches_reference_sql(job(spark, shop), job, shop)


@pytest.mark.exhaustive
@pytest.mark.parametrize("job", JOBS_WITHOUT_DATABASE, ids=job_name)
def test_handles_empty_tables(spark, empty_shop, job):
    result = job(spark, empty_shop)
    if has_plain_sql(job):
        assert_matches_reference_sql(result, job, empty_shop)
    else:
        assert result.collect() == []
