"""Test the graph jobs on synthetic graphs that are large, deep or slow to converge."""

from datetime import datetime, timedelta

import pytest

from shoptrail import jobs
from tests.made_up import JUNE_24_MS, make_action, line, records, write_tables
from tests.support import rows


def make_session_actions(session_id, pages, orders=False):
    start = datetime(2019, 6, 1)
    actions = [
        make_action(session_id, f"{start + timedelta(seconds=second)}", page)
        for second, page in enumerate(pages)
    ]
    return [
        *actions[:-1],
        actions[-1] | {"order_category_ids": "1" if orders else None},
    ]


def test_order_probability_with_long_chain_and_repeated_cycles(spark, tmp_path):
    actions = [
        *make_session_actions("chain", range(100, 1300), orders=True),
        *make_session_actions("leaves halfway", [700]),
        *make_session_actions("wavers and orders", [1, 2] * 1000, orders=True),
        *make_session_actions("wavers and leaves", [1, 2] * 1000),
        *make_session_actions("never orders", [3, 4] * 1000),
    ]
    actual = rows(
        jobs.page_order_probability(
            spark, write_tables(tmp_path, user_visit_action=actions)
        )
    )
    probabilities = {page: probability for page, _, probability in actual}
    assert probabilities.pop(3) == probabilities.pop(4) == 0
    assert probabilities == pytest.approx(
        {page: 0.5 if page <= 700 else 1 for page in (1, 2, *range(100, 1300))},
        abs=1e-12,
    )


def test_click_depth_with_large_tree_and_chain(spark, tmp_path):
    tree_actions = [
        action
        for page in range(2, 1500)
        for action in make_session_actions(f"to {page}", [(page + 8) // 10, page])
    ]
    actions = [
        *tree_actions,
        *make_session_actions("chain", [1499, *range(2000, 2016)]),
        *make_session_actions("apart", [3000, 1]),
    ]
    expected = {1: (0, None), 3000: (None, None)}
    for page in (*range(2, 1500), *range(2000, 2016)):
        parent = (page + 8) // 10 if page < 2000 else 1499 if page == 2000 else page - 1
        expected[page] = (expected[parent][0] + 1, parent)
    actual = rows(
        jobs.page_click_depth(spark, write_tables(tmp_path, user_visit_action=actions))
    )
    assert {page: (depth, parent) for page, depth, parent in actual} == expected


def test_long_account_chain_forms_single_fraud_ring(spark, tmp_path):
    edge_times = [
        (JUNE_24_MS + 1000 * (3 * edge + occurrence), edge)
        for edge in range(300)
        for occurrence in range(3)
    ]
    log = records(
        [(ms, line(ms, user)) for ms, edge in edge_times for user in (edge, edge + 1)]
    )
    rings_df = jobs.click_fraud_rings(spark, write_tables(tmp_path, ads_log=log))
    assert rows(rings_df.groupBy("ring_id").count()) == [(0, 301)]
