"""Page ordering and transitions within a session, shared by all page analyses.

Rows are ordered by timestamp in seconds, then by page ID. Rows without a session ID or a valid timestamp are excluded.
"""

from pyspark.sql import DataFrame

from shoptrail.operators.timelines import Timelines

PAGE_ORDER = ("second", "page_id")


def page_steps(actions: DataFrame, *extra_exprs: str) -> Timelines:
    """Build per-session timelines with `second`, `page_id` and any `extra_exprs`."""
    events = actions.selectExpr(
        "session_id", "unix_seconds(action_time) AS second", "page_id", *extra_exprs
    )
    return Timelines.of(events, "session_id", "second")


def page_hops(steps: Timelines) -> DataFrame:
    """Return transitions between consecutive rows: `from_page`, `to_page`, elapsed seconds `gap_s` and count `hops`.

    A row with n `copies` also produces n - 1 self-transitions with a zero gap.
    """
    with_next = steps.with_following(PAGE_ORDER, PAGE_ORDER).rows()
    hop_expr = "stack(2, next_1.page_id, next_1.second - second, 1L, page_id, 0L, copies - 1) AS (to_page, gap_s, hops)"
    return with_next.selectExpr(*steps.group, "page_id AS from_page", hop_expr).filter(
        "to_page IS NOT NULL AND hops > 0"
    )


def collapse_repeated_pages(steps: Timelines) -> Timelines:
    """Deduplicate consecutive rows on the same page, keeping the last, and add the next page as `next_1.page_id`."""
    with_next = steps.with_following(PAGE_ORDER, ["page_id"])
    return with_next.apply(
        lambda df: df.filter("page_id IS DISTINCT FROM next_1.page_id")
    )
