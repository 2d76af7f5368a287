"""Boundary tests that run each job on synthetic rows around its thresholds and check hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from shoptrail import jobs
from tests.made_up import (
    DAY,
    HOUR,
    JUNE_24_MS,
    MINUTE,
    make_action,
    line,
    records,
    write_tables,
)
from tests.support import job_name, rows

MONDAY = date(2019, 6, 24)
TUESDAY = date(2019, 6, 25)
NEXT_MONDAY = date(2019, 7, 1)


def timestamp_at(offset_ms: int) -> datetime:
    """Return the timestamp `offset_ms` milliseconds after the start of `MONDAY`."""
    return datetime(2019, 6, 24) + timedelta(milliseconds=offset_ms)


def step(session_id: str | None, offset_ms: int, **columns) -> dict:
    return make_action(
        session_id, f"{timestamp_at(offset_ms):%Y-%m-%d %H:%M:%S}", **columns
    )


def make_on_time_records(*events: tuple) -> list[dict]:
    """Build records that arrive at their event time. Each event is a time offset plus any other `line` arguments."""
    return records(
        [
            (JUNE_24_MS + offset_ms, line(JUNE_24_MS + offset_ms, *rest))
            for offset_ms, *rest in sorted(events)
        ]
    )


@pytest.fixture(scope="module")
def sessions(tmp_path_factory):
    actions = [
        step("long", 0, user_id=7, search_keyword=" Tea "),
        step("long", 0, user_id=7, click_category_id=1),
        step("long", 30 * MINUTE, user_id=5, order_category_ids="1"),
        step("long", HOUR + 1000, user_id=7, pay_category_ids="1"),
        step("short", 0, search_keyword="TEA"),
        step("short", 4000, search_keyword="cake"),
        step("short", 9000, click_category_id=2),
        make_action("timeless", "2019-06-24 24:00:00"),
        step(None, 0, search_keyword="tea"),
    ]
    return write_tables(tmp_path_factory.mktemp("sessions"), user_visit_action=actions)


EXPECTED_SESSION_RESULTS = {
    jobs.session_summary: [
        ("long", 5, timestamp_at(0), timestamp_at(HOUR + 1000), 3601, 4, 1, 1, 1, 1),
        ("short", 1, timestamp_at(0), timestamp_at(9000), 9, 3, 2, 1, 0, 0),
        ("timeless", 1, None, None, None, 1, 0, 0, 0, 0),
    ],
    jobs.session_step_distribution: [
        (1, 2, 2 / 3),
        (4, 1, 1 / 3),
        *[(edge, 0, 0) for edge in (7, 10, 30, 60)],
    ],
    jobs.session_duration_distribution: [
        (0, 0, 0),
        (1, 1, 0.5),
        *[(edge, 0, 0) for edge in (10, 30, 60, 180, 600)],
        (1800, 1, 0.5),
    ],
    jobs.split_idle_sessions: [
        ("long", 1, timestamp_at(0), timestamp_at(30 * MINUTE), 3),
        ("long", 2, timestamp_at(HOUR + 1000), timestamp_at(HOUR + 1000), 1),
        ("short", 1, timestamp_at(0), timestamp_at(9000), 3),
    ],
    jobs.search_keyword_performance: [("cake", 1, 1, 1, 0, 1), ("tea", 2, 2, 0, 1, 0)],
    jobs.daily_top_categories: [(MONDAY, 1, 1, 1, 1, 1), (MONDAY, 2, 1, 0, 0, 2)],
}


@pytest.mark.parametrize("job", EXPECTED_SESSION_RESULTS, ids=job_name)
def test_session_jobs_at_bucket_idle_gap_and_search_boundaries(spark, sessions, job):
    assert rows(job(spark, sessions)) == EXPECTED_SESSION_RESULTS[job]


@pytest.fixture(scope="module")
def catalogue(tmp_path_factory):
    """Product 2 and city 9 are missing from the dimension tables; product 3 and user 2 have no activity."""
    clicks = [
        (0, 1, 3),
        (0, 1, 3),
        (0, 1, 2),
        (0, 1, 1),
        (0, 2, 1),
        (7, 2, 1),
        (7, 2, 9),
        (7, 1, 9),
    ]
    actions = [
        step(
            "s",
            day * DAY,
            click_category_id=10 * product,
            click_product_id=product,
            city_id=city,
        )
        for day, product, city in clicks
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalogue"),
        user_visit_action=[
            *actions,
            step("s", 0, order_category_ids="10", order_product_ids="1, 1,x,2"),
            step("t", 0, pay_category_ids="10", pay_product_ids="1,1"),
            step("u", 0, user_id=3, pay_category_ids="20", pay_product_ids="2"),
        ],
        product_info=[
            {"product_id": 1, "product_name": "kettle", "extend_info": "own"},
            {"product_id": 3, "product_name": "cup", "extend_info": "own"},
        ],
        city_info=[{"city_id": city, "area": "north"} for city in (1, 2, 3)],
        user_info=[{"user_id": 1}, {"user_id": 2}],
        banned_users=[{"user_id": 2}],
        ads_log=make_on_time_records((0, 1), (0, 1), (0, 3)),
    )


EXPECTED_CATALOGUE_RESULTS = {
    jobs.product_funnel: [
        (1, "kettle", True, 5, 2, 2, 1),
        (2, None, False, 3, 1, 1, 1),
        (3, "cup", True, 0, 0, 0, 0),
    ],
    jobs.area_top_products: [
        (MONDAY, "north", 1, "kettle", "own", 4, 1),
        (MONDAY, "north", 2, None, None, 1, 2),
        (NEXT_MONDAY, "north", 2, None, None, 1, 1),
    ],
    jobs.area_product_city_shares: [
        ("north", 1, "kettle", 4, 1, 3, 0.5, 1, 0.25, 1),
        ("north", 2, None, 2, 2, 1, 1, None, None, 0),
    ],
    jobs.area_seller_subtotals: [
        (month, area, *total)
        for month in ("2019-06", None)
        for area in ("north", None)
        for total in [("own", 2, 1), ("unknown", 1, 1), (None, 3, 2)]
    ],
    jobs.trending_products: [(NEXT_MONDAY, 2, 2, 1, 1, 1)],
    jobs.user_activity_profile: [
        (1, 2, 2, NEXT_MONDAY, 8, 1, 1, 10, 2, False),
        (2, 0, 0, None, 0, 0, 0, None, 0, True),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_CATALOGUE_RESULTS, ids=job_name)
def test_handles_unmatched_product_city_and_user_join_keys(spark, catalogue, job):
    assert rows(job(spark, catalogue)) == EXPECTED_CATALOGUE_RESULTS[job]


def test_burst_window_excludes_click_exactly_one_minute_earlier(spark, tmp_path):
    bursts = [(MINUTE, user) for user in (1, 2) for _ in range(19)]
    source = write_tables(
        tmp_path, ads_log=make_on_time_records((0, 1), (1, 2), *bursts)
    )
    assert rows(jobs.ad_rapid_clickers(spark, source)) == [
        (2, 20, timestamp_at(MINUTE), 19)
    ]


def test_area_hop_includes_ten_minute_gap_and_counts_on_end_date(spark, tmp_path):
    route = [(0, "south elm"), (MINUTE, "north oak"), (3 * MINUTE, "south elm")]
    clicks = [
        (offset_ms, user, 1, place) for user in (1, 2) for offset_ms, place in route
    ]
    source = write_tables(
        tmp_path,
        ads_log=make_on_time_records((-10 * MINUTE, 1), (-10 * MINUTE - 1, 2), *clicks),
    )
    assert rows(jobs.ad_area_hoppers(spark, source)) == [(MONDAY, 1, 3, MINUTE)]


def test_attributes_order_to_last_click_within_one_day_inclusive(spark, tmp_path):
    source = write_tables(
        tmp_path,
        user_visit_action=[
            step("s", DAY, user_id=user, order_category_ids="1")
            for user in (1, 2, 3, 3)
        ],
        ads_log=make_on_time_records(
            (0, 1, 4),
            (-1, 2, 4),
            (DAY + 1, 2, 4),
            (DAY - 1, 3, 4),
            (DAY, 3, 6),
            (DAY, 3, 5),
        ),
    )
    assert rows(jobs.ad_order_attribution(spark, source)) == [
        (4, 1, 1, 86_400),
        (5, 2, 1, 0),
    ]


def test_click_through_rate_requires_impressions_from_non_banned_users(spark, tmp_path):
    source = write_tables(
        tmp_path,
        ad_impression_log=make_on_time_records(
            (0, 1, 1), (0, 1, 1), (0, 9, 1), (0, 9, 2)
        ),
        ads_log=make_on_time_records(
            (1, 1, 1), (1, 1, 1), (1, 2, 1), (1, 9, 1), (1, 1, 2)
        ),
        banned_users=[{"user_id": 9}],
    )
    actual = rows(jobs.ad_click_through_rate(spark, source))
    assert actual == [
        (MONDAY, 1, 2, 1, 3, 2, 1.5, 2),
        (MONDAY, 2, 0, 0, 1, 1, None, None),
    ]


def test_blacklist_threshold_applies_per_ad_and_day_but_flags_all_user_clicks(
    spark, tmp_path
):
    log = make_on_time_records(
        *[(0, 1, 1)] * 5, (DAY, 1, 2), *[(DAY - 1, 2, 1)] * 4, (DAY, 2, 1), (0, 2, 2)
    )
    actual = rows(
        jobs.blacklist_threshold_sweep(spark, write_tables(tmp_path, ads_log=log))
    )
    assert actual == [
        (5, 1, 6, 0.5),
        *[(threshold, 0, 0, 0) for threshold in (10, 20, 50, 100, 101, 200)],
    ]


def test_record_is_late_only_when_delay_exceeds_one_minute(spark, tmp_path):
    lines = [
        line(JUNE_24_MS),
        line(JUNE_24_MS - 1),
        None,
        line(JUNE_24_MS + 2 * MINUTE),
    ]
    source = write_tables(
        tmp_path, ads_log=records([(JUNE_24_MS + MINUTE, text) for text in lines])
    )
    assert rows(jobs.ad_feed_health(spark, source)) == [
        ("ads_log", 0, timestamp_at(0), 2, 0, 2, 0, MINUTE),
        ("ads_log", 1, timestamp_at(0), 1, 0, 0, 1, MINUTE + 1),
        ("ads_log", 2, timestamp_at(0), 1, 1, 0, 0, None),
    ]


def test_gap_of_exactly_five_minutes_does_not_end_click_run(spark, tmp_path):
    source = write_tables(
        tmp_path,
        ads_log=make_on_time_records(
            (0, 1, 1), (5 * MINUTE, 1, 2), (10 * MINUTE + 1, 1, 2)
        ),
    )
    assert rows(jobs.ad_click_runs(spark, source)) == [
        (1, timestamp_at(0), timestamp_at(5 * MINUTE), 2, 2),
        (1, timestamp_at(10 * MINUTE + 1), timestamp_at(10 * MINUTE + 1), 1, 1),
    ]


def test_click_arriving_exactly_at_daily_cutoff_is_late(spark, tmp_path):
    cutoff_ms = JUNE_24_MS + DAY + HOUR
    log = records(
        [
            (cutoff_ms - 1, line(JUNE_24_MS)),
            (cutoff_ms, line(JUNE_24_MS + DAY - 1)),
            (cutoff_ms, line(JUNE_24_MS + DAY)),
        ]
    )
    actual = rows(jobs.ad_day_close(spark, write_tables(tmp_path, ads_log=log)))
    assert actual == [(MONDAY, 1, 1, 1), (TUESDAY, 1, 1, 0)]
