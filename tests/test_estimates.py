"""Test jobs with no exact SQL reference: sketch error bounds, sampling invariants and solver equations."""

import math
from collections import Counter

import pytest

from shoptrail import jobs
from shoptrail.operators.sampling import stratified_sample
from tests.made_up import JUNE_24_MS, make_action, line, records, write_tables
from tests.support import make_test_params, run_duckdb_query, rows, to_sorted_rows


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write synthetic tables with user cardinalities too high for a sketch to count exactly."""

    def make_keyword(user):
        """Return a long-tail keyword or one of ~50 whose frequencies increase linearly across the threshold."""
        return f"rare {user}" if user % 3 else f"common {math.isqrt(user % 3000)}"

    audiences = [
        (group_id, user)
        for group_id in range(1, 10)
        for user in range(group_id * 3000, group_id * 3000 + 12_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        user_visit_action=[
            make_action(
                "s",
                f"2019-06-0{day} 10:00:00",
                user_id=user,
                search_keyword=make_keyword(user),
            )
            for day, user in audiences
        ],
        ad_impression_log=records(
            [(JUNE_24_MS, line(JUNE_24_MS, user, ad)) for ad, user in audiences]
        ),
    )


@pytest.fixture(
    params=make_test_params(["odd_shop", "crowded_shop", "shop"], usually=2)
)
def source(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, num_exact_columns, scale=None):
    """Assert that leading columns match exactly and the rest are within 5% in 95% of rows and 15% in all rows."""
    assert exact and [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]

    def get_fraction_within(rel_tol, abs_tol):
        approx_columns = range(num_exact_columns, len(exact[0]))
        return sum(
            all(
                abs(actual[i] - expected[i])
                <= max(rel_tol * expected[scale or i], abs_tol)
                for i in approx_columns
            )
            for actual, expected in zip(estimated, exact)
        ) / len(exact)

    assert get_fraction_within(0.05, 2) >= 0.95
    assert get_fraction_within(0.15, 3) == 1


def test_page_visitors_within_error_bounds(spark, source):
    exact_sql = """
        SELECT d.day, page_id, count(*) FILTER (a.day = d.day), count(DISTINCT user_id) FILTER (a.day = d.day),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, page_id FROM actions) d JOIN actions a USING (page_id)
        WHERE a.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
    """
    assert_close(
        rows(jobs.approx_page_visitors(spark, source)),
        to_sorted_rows(run_duckdb_query(source, exact_sql)),
        3,
    )


def test_visitor_sketches_merge_across_runs(spark, odd_shop, tmp_path):
    jobs.approx_page_visitors(
        spark, odd_shop, end_date="2019-06-23", output=str(tmp_path)
    )
    incremental_df = jobs.approx_page_visitors(
        spark, odd_shop, start_date="2019-06-24", output=str(tmp_path)
    )
    assert rows(incremental_df) == rows(jobs.approx_page_visitors(spark, odd_shop))


def test_live_reach_within_error_bounds(spark, source):
    exact_sql = "SELECT date, ad_id, count(*), count(DISTINCT user_id) FROM impressions GROUP BY ALL"
    assert_close(
        rows(jobs.ad_live_reach(spark, source)),
        to_sorted_rows(run_duckdb_query(source, exact_sql)),
        3,
    )


def test_audience_overlap_within_error_bounds(spark, source):
    exact_sql = """
        WITH audiences AS (SELECT ad_id, list(DISTINCT user_id) AS users FROM impressions GROUP BY ad_id)
        SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, len(list_distinct(a.users || b.users)) AS united,
            len(a.users) + len(b.users) - united
        FROM audiences a JOIN audiences b ON a.ad_id < b.ad_id
    """
    estimated = rows(jobs.approx_ad_audience_overlap(spark, source))
    assert_close(
        estimated, to_sorted_rows(run_duckdb_query(source, exact_sql)), 2, scale=2
    )
    assert all(
        0 <= intersection_size <= union_size
        for _, _, union_size, intersection_size in estimated
    )


def test_hot_keywords_within_error_bounds(spark, source):
    exact_sql = """
        SELECT lower(trim(search_keyword, ' ')) AS keyword, count(*)
        FROM actions WHERE kind = 'search' AND keyword <> '' GROUP BY keyword
    """
    counts = dict(to_sorted_rows(run_duckdb_query(source, exact_sql)))
    total = sum(counts.values())
    reported = rows(jobs.approx_hot_keywords(spark, source))
    assert {keyword for keyword, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in reported
    }
    assert reported
    for keyword, searches, total_searches in reported:
        assert counts[keyword] >= 0.004 * total
        assert abs(searches - counts[keyword]) <= 0.001 * total
        assert total_searches == total


@pytest.mark.parametrize(
    "source", make_test_params(["odd_shop", "shop"], usually=1), indirect=True
)
def test_samples_ten_percent_of_sessions_per_hour(spark, source):
    start_hours_sql = (
        "SELECT session_id, date_trunc('hour', min(ts)) FROM steps GROUP BY session_id"
    )
    start_hours = dict(to_sorted_rows(run_duckdb_query(source, start_hours_sql)))
    stratum_sizes = Counter(start_hours.values())
    sample = rows(jobs.sample_sessions(spark, source))
    expected = [
        (hour, slot + 1, size)
        for hour, size in sorted(stratum_sizes.items())
        for slot in range(-(-size // 10))
    ]
    assert [row[:3] for row in sample] == expected
    assert all(start_hours.pop(session) == hour for hour, _, _, session in sample)


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark):
    items_df = spark.range(20_000).selectExpr("0 AS stratum", "id")

    def sample_ids(df, seed):
        return {
            row.id
            for row in stratified_sample(df, ["stratum"], "id", 10, seed).collect()
        }

    first_sample = sample_ids(items_df, 1)
    assert len(first_sample) == 2000 and first_sample == sample_ids(
        items_df.repartition(5), 1
    )
    assert 140 < len(first_sample & sample_ids(items_df, 2)) < 260
    assert 900 < sum(item < 10_000 for item in first_sample) < 1100


@pytest.mark.parametrize("percent", [0, 1, 10, 100])
def test_prefiltering_preserves_sample_for_large_small_and_null_strata(spark, percent):
    items_df = spark.range(6000).selectExpr(
        "nullif(if(id < 3000, id % 700, -1), 5) AS stratum", "nullif(id, 9) AS id"
    )
    items_df = items_df.union(items_df.filter("id % 50 = 0"))
    prefiltered_sample_df = stratified_sample(
        items_df, ["stratum"], "id", percent, 3, shortlist=True
    )
    assert rows(prefiltered_sample_df) == rows(
        stratified_sample(items_df, ["stratum"], "id", percent, 3)
    )


@pytest.mark.parametrize(
    "source", make_test_params(["odd_shop", "shop"], usually=1), indirect=True
)
@pytest.mark.parametrize("sliced", [False, True])
def test_order_probabilities_satisfy_markov_chain_equations(
    spark, source, sliced, request
):
    if sliced:
        request.getfixturevalue("hot_groups")
    transitions_sql = """
        SELECT page_id, kind = 'order' AS is_order, lead(page_id) OVER w
        FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
        WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id, is_order)
        QUALIFY count(*) FILTER (is_order) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
    """
    actual = rows(jobs.page_order_probability(spark, source))
    probabilities = {page: probability for page, _, probability in actual} | {None: 0}
    views, sums = Counter(), Counter()
    for page, is_order, next_page in to_sorted_rows(
        run_duckdb_query(source, transitions_sql)
    ):
        views[page] += 1
        sums[page] += 1 if is_order else probabilities[next_page]
    assert actual == [
        (page, views[page], pytest.approx(sums[page] / views[page], rel=1e-9, abs=0))
        for page in views
    ]
