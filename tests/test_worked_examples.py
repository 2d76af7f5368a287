"""Tests for the core reports, using small synthetic datasets and hand-calculated expected results."""

from datetime import date, datetime

import pytest

from shoptrail import jobs
from shoptrail.sinks.serving import ServingStore
from shoptrail.streaming.runtime import StreamOptions
from tests.made_up import JUNE_24_MS, make_action, line, records, write_tables
from tests.support import job_name, rows

JUNE_1 = {"start_date": "2019-06-01", "end_date": "2019-06-01"}
TEN_O_CLOCK_MS = 1559383200000


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    actions = [
        make_action("s-a", "2019-06-01 10:00:10", 1, click_category_id=1),
        make_action("s-a", "2019-06-01 10:00:40", 2, click_category_id=1),
        make_action("s-a", "2019-06-01 10:01:10", 3, order_category_ids="1,2"),
        make_action("s-a", "2019-06-01 10:01:15", 1, pay_category_ids="1"),
        make_action("s-b", "2019-06-01 11:00:00", 1, click_category_id=2),
        make_action("s-b", "2019-06-01 11:00:10", 9),
        make_action(
            "s-b", "2019-06-01 11:00:30", 2, click_category_id=2, order_category_ids="3"
        ),
        make_action("s-c", "2019-06-01 23:59:50", 1, click_category_id=1),
        make_action("s-c", "2019-06-01 23:59:51", 3, order_category_ids="2,3,3"),
        make_action("s-c", "2019-06-01 23:59:51", 2, click_category_id=2),
        make_action("s-c", "2019-06-02 00:00:05", 1, click_category_id=3),
    ]
    clicks = [
        (1_000, "1559383201000 华北 北京 1 1"),
        (5_000, "1559383205000 华北 北京 1 1"),
        (9_999, "1559383209999 华北 天津 2 2"),
        (10_000, "1559383210000 华北 北京 1 1"),
        (14_999, "1559383212000 华北 北京 1 2"),
        (15_000, "1559383215000 华东 上海 2 1"),
        (16_000, "bad line"),
        (61_000, "1559383261000 华北 北京 1 3"),
        (65_000, "1559383265000 华北 天津 2 4"),
        (66_000, "1559296800000 华北 天津 2 2"),
    ]
    ads_log = records(
        [(TEN_O_CLOCK_MS + offset_ms, log_line) for offset_ms, log_line in clicks]
    )
    return write_tables(
        tmp_path_factory.mktemp("example"), user_visit_action=actions, ads_log=ads_log
    )


def test_top_categories_breaks_click_ties_by_order_count(spark, source):
    assert rows(jobs.top_categories(spark, source, **JUNE_1)) == [
        (1, 3, 1, 1, 2),
        (2, 3, 2, 0, 1),
        (3, 0, 2, 0, 3),
    ]


def test_empty_end_date_is_unbounded_and_row_count_is_logged(spark, source, caplog):
    caplog.set_level("INFO", "shoptrail")
    assert rows(jobs.top_categories(spark, source, "2019-06-02", "")) == [
        (3, 1, 0, 0, 1)
    ]
    assert "1 actions from 2019-06-02 to the end" in caplog.text


def test_top_category_sessions_preserves_full_session_ids(spark, source):
    ranking_df = jobs.top_category_sessions(spark, source, **JUNE_1)
    assert rows(ranking_df) == [
        (1, "s-a", 2, 1),
        (1, "s-c", 1, 2),
        (2, "s-b", 2, 1),
        (2, "s-c", 1, 2),
    ]


def test_page_conversion_counts_only_direct_transitions(spark, source):
    rates_df = jobs.page_conversion(spark, source, flow=[1, 2, 3, 4], **JUNE_1)
    assert rows(rates_df) == [(1, 2, 2, 4, 0.5), (2, 3, 2, 3, 2 / 3)]


def test_funnel_allows_intermediate_and_repeated_pages(spark, source):
    funnel_df = jobs.page_flow_funnel(spark, source, flow=[1, 2, 1, 4])
    assert rows(funnel_df) == [
        (1, 1, 3, None, 1.0),
        (2, 2, 3, 1.0, 1.0),
        (3, 1, 2, 2 / 3, 2 / 3),
        (4, 4, 0, 0.0, 0.0),
    ]


def test_dwell_time_measures_elapsed_time_within_date_range(spark, source):
    dwell_df = jobs.page_dwell_time(spark, source, **JUNE_1)
    assert rows(dwell_df) == [(1, 3, 13666), (2, 2, 15000), (3, 1, 5000), (9, 1, 20000)]


def test_order_probability_propagates_through_page_transitions(spark, source):
    probabilities = rows(jobs.page_order_probability(spark, source))
    assert probabilities == [
        pytest.approx(row)
        for row in [(1, 3, 2 / 3), (2, 3, 2 / 3), (3, 2, 1.0), (9, 1, 2 / 3)]
    ]


def test_blacklist_threshold_is_inclusive(spark, source):
    assert rows(jobs.ad_blacklist(spark, source, threshold=3)) == [(1, True)]


def test_ban_applies_to_all_ads_from_next_interval(spark, source):
    accepted_df = jobs.gate_ad_clicks(spark, source, threshold=3)
    assert [offset for (offset,) in rows(accepted_df.select("log_offset"))] == [
        0,
        1,
        2,
        3,
        4,
        5,
        8,
        9,
    ]


def test_rankings_are_served_as_json(spark, source, tmp_path):
    ranking_df = jobs.area_top_ads(spark, source, StreamOptions(output=str(tmp_path)))
    assert (date(2019, 5, 31), "华北", 2, 1, 1) in rows(ranking_df)
    assert rows(ServingStore(spark, f"{tmp_path}/area_top_ads").read()) == [
        ("top3_ads_per_day:2019-05-31", "华北", '[{"2":1}]'),
        ("top3_ads_per_day:2019-06-01", "华东", '[{"1":1}]'),
        ("top3_ads_per_day:2019-06-01", "华北", '[{"1":3},{"2":2},{"3":1}]'),
    ]


def test_trend_filters_by_arrival_time_and_buckets_by_event_time(spark, source):
    assert rows(jobs.ad_click_trend(spark, source)) == [
        (datetime(2019, 5, 31, 10), 1),
        (datetime(2019, 6, 1, 10, 0, 10), 3),
        (datetime(2019, 6, 1, 10, 1), 2),
    ]


MAY_31 = date(2019, 5, 31)
DAY_1 = date(2019, 6, 1)
DAY_2 = date(2019, 6, 2)
EXPECTED_RESULTS = {
    jobs.page_traffic: [
        (1, 5, 1, 3, 2, 0, 0),
        (2, 3, 1, 0, 1, 0, None),
        (3, 2, 1, 0, 0, 0, None),
        (9, 1, 1, 0, 0, 0, None),
    ],
    jobs.page_transitions: [
        (1, 2, 2, 2, 2 / 3, 15.5),
        (1, 9, 1, 1, 1 / 3, 10),
        (2, 3, 2, 2, 1, 15),
        (3, 1, 2, 2, 1, 9.5),
        (9, 2, 1, 1, 1, 20),
    ],
    jobs.top_page_paths: [("1-2-3-1", 2, 2, 1)],
    jobs.page_click_depth: [(1, 0, None), (2, 1, 1), (3, 2, 2), (9, 1, 1)],
    jobs.purchase_funnel: [(DAY_1, 3, 3, 2, 1, 1 / 3)],
    jobs.category_funnel: [
        (1, 3, 1, 1, 1, 1 / 3, 1),
        (2, 3, 2, 0, 0, 2 / 3, 0),
        (3, 1, 2, 0, 0, 2, 0),
    ],
    jobs.daily_action_counts: [
        (DAY_1, 10, 6, 2, 1, 0, 1, 3, 1),
        (DAY_2, 1, 1, 0, 0, 0, 0, 1, 1),
    ],
    jobs.rolling_active_users: [(DAY_1, 1, 1, 1, 1, 1), (DAY_2, 1, 1, 1, 0, 1)],
    jobs.weekly_retention: [(date(2019, 5, 27), 0, 1, 1, 1)],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=job_name)
def test_reports_match_expected_results(spark, source, job):
    assert rows(job(spark, source)) == EXPECTED_RESULTS[job]


def test_restated_totals_also_exclude_clicks_before_ban(spark, source):
    assert rows(jobs.blacklist_restated_totals(spark, source, threshold=3)) == [
        (MAY_31, 2, 1, 0, 1, 0),
        (DAY_1, 1, 4, 3, 1, 1),
        (DAY_1, 2, 2, 1, 1, 1),
        (DAY_1, 3, 1, 1, 0, 1),
        (DAY_1, 4, 1, 0, 1, 0),
    ]


def test_sliding_windows_count_distinct_users(spark, source):
    windows = rows(jobs.ad_sliding_minute(spark, source, span_s=120, slide_s=60))
    assert [
        (f"{start:%d %H:%M}", click_count, user_count)
        for start, click_count, user_count in windows
    ] == [
        ("31 09:59", 1, 1),
        ("31 10:00", 1, 1),
        ("01 09:59", 6, 2),
        ("01 10:00", 8, 2),
        ("01 10:01", 2, 2),
    ]


def test_payments_settle_units_fifo_and_never_match_later_orders(spark, tmp_path):
    events = [
        (1, "pay", "5"),
        (2, "order", "5,5"),
        (3, "order", "5,5,6"),
        (3, "pay", "5,5,5"),
        (4, "pay", "5,5"),
    ]
    actions = [
        make_action(
            None,
            f"2019-06-01 0{hour}:00:00",
            **{
                f"{action_type}_category_ids": "1",
                f"{action_type}_product_ids": product_ids,
            },
        )
        for hour, action_type, product_ids in [*events, (5, "order", "5")]
    ]
    actual_rows = rows(
        jobs.order_payment_reconciliation(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
    )
    assert [
        (product_id, ordered_at and ordered_at.hour, paid_at and paid_at.hour, *rest)
        for _, product_id, ordered_at, paid_at, *rest in actual_rows
    ] == [
        (5, 2, 3, "settled", 2),
        (5, 3, 3, "settled", 1),
        (5, 3, 4, "settled", 1),
        (5, 5, None, "unpaid", 1),
        (5, None, 1, "unmatched", 1),
        (5, None, 4, "unmatched", 1),
        (6, 3, None, "unpaid", 1),
    ]


def test_exposure_lift_compares_users_within_same_activity_level(spark, tmp_path):
    orders = [
        make_action("s", "2019-07-07 10:00:00", user_id=user_id, order_category_ids="1")
        for user_id in (1, 2, 9)
    ]
    source = write_tables(
        tmp_path,
        user_info=[{"user_id": user_id, "age": 30} for user_id in (1, 2, 3, 9)],
        user_visit_action=[*orders, make_action("s", "2019-06-23 10:00:00", user_id=9)],
        ad_impression_log=records(
            [
                (JUNE_24_MS, line(JUNE_24_MS, *impression))
                for impression in [(1, 1), (9, 1), (9, 2), (77, 3)]
            ]
        ),
    )
    assert rows(jobs.ad_exposure_lift(spark, source)) == [
        (1, 2, 1, 1, 0.5, 2),
        (2, 1, 0, 0, 0, None),
    ]


def test_search_suggestions_cover_every_character_prefix(spark, tmp_path):
    searches = [
        (1, "A 😀"),
        (2, " a 😀 "),
        (1, "ab"),
        (2, "ab"),
        (3, "AB"),
        (1, "ac"),
        (1, "ac"),
    ]
    actions = [
        make_action(None, None, user_id=user_id, search_keyword=keyword)
        for user_id, keyword in searches
    ]
    assert rows(
        jobs.search_suggestions(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
    ) == [
        ("a", 1, "ab", 3),
        ("a", 2, "a 😀", 2),
        ("a ", 1, "a 😀", 2),
        ("a 😀", 1, "a 😀", 2),
        ("ab", 1, "ab", 3),
    ]
