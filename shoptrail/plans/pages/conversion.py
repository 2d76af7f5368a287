"""Conversion along a target page flow: direct page-to-page rates, and a funnel that allows intermediate pages."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoptrail.defaults import CHECKOUT_FLOW, END_DATE, START_DATE
from shoptrail.functions.actions import filter_valid_session_actions
from shoptrail.functions.times import interval_number
from shoptrail.operators.timelines import SLICE_S
from shoptrail.plans.pages.hops import page_hops, page_steps
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sinks.results import Destination, ResultStore
from shoptrail.sources.tables import read_actions

PAGE_CONVERSION = TableSpec(
    "page_conversion",
    "task_id string, from_page bigint, to_page bigint, hops bigint, views bigint, rate double",
    ("task_id", "from_page", "to_page"),
)


def is_flow_hop(flow: Sequence[int]) -> Column:
    """Return a predicate that is true when `to_page` directly follows `from_page` in the flow."""
    conditions = [
        f"(from_page = {int(page)} AND to_page = {int(next_page)})"
        for page, next_page in pairwise(flow)
    ]
    return expr(" OR ".join(conditions) or "false")


def conversion_rates(
    hops: DataFrame, views: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each page pair's conversion rate: its total `hops` divided by the total `views` of its `from_page`."""
    pairs = hops.groupBy(*by, "from_page", "to_page").agg(expr("sum(hops) AS hops"))
    page_views = views.groupBy(*by, "from_page").agg(expr("sum(views) AS views"))
    return pairs.join(page_views, [*by, "from_page"]).selectExpr(
        *pairs.columns, "views", "hops / views AS rate"
    )


def flow_conversion(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Return the conversion rate for each pair of consecutive flow pages with at least one transition.

    Only direct transitions count: no other page, in the flow or not, may come between the two. Every row counts as a
    view, even if it has no session ID or timestamp.
    """
    views = actions.filter(col("page_id").isin(*flow)).selectExpr(
        "page_id AS from_page", "1L AS views"
    )
    return conversion_rates(
        page_hops(page_steps(actions)).filter(is_flow_hop(flow)), views
    )


def flow_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each funnel stage in order, allowing other pages between stages.

    Each time slice of a session is reduced to a state transition table that maps every start stage to an end stage.
    Applying these tables in order gives the session's final stage without collecting all of its rows in one task.
    Rows are deduplicated by session, second and page.
    """
    if not flow:
        raise ValueError("the flow needs at least one page")
    pages_expr = f"array({', '.join(f'bigint({int(page)})' for page in flow)})"
    slices = (
        filter_valid_session_actions(actions.filter(col("page_id").isin(*flow)))
        .groupBy("session_id", interval_number("action_time", SLICE_S).alias("slice"))
        .agg(
            expr(
                "sort_array(collect_set(struct(action_time, page_id))).page_id AS visited"
            )
        )
    )
    stage_expr = f"aggregate(visited, start, (stage, page) -> if(page = get({pages_expr}, stage), stage + 1, stage))"
    transition_tables = slices.selectExpr(
        "*", f"transform(sequence(0, {len(flow)}), start -> {stage_expr}) AS ends"
    )
    sessions = transition_tables.groupBy("session_id").agg(
        expr(
            "aggregate(sort_array(collect_list(struct(slice, ends))), 0, (stage, s) -> s.ends[stage]) AS stage"
        )
    )
    counts = ", ".join(f"count_if(stage > {index})" for index in range(len(flow)))
    stages = sessions.selectExpr(f"array({counts}) AS reached").selectExpr(
        "*", "posexplode(reached) AS (i, sessions)"
    )
    return stages.selectExpr(
        "bigint(i + 1) AS stage",
        f"{pages_expr}[i] AS page_id",
        "sessions",
        "try_divide(sessions, get(reached, i - 1)) AS step_rate",
        "try_divide(sessions, reached[0]) AS overall_rate",
    )


def page_conversion(
    spark: SparkSession,
    source: str,
    start_date: str | None = START_DATE,
    end_date: str | None = END_DATE,
    flow: Sequence[int] = CHECKOUT_FLOW,
    destination: Destination = Destination(),
) -> DataFrame:
    """Compute the direct conversion rate from each flow page to the next and write it to the page_conversion table."""
    rates = flow_conversion(read_actions(spark, source, start_date, end_date), flow)
    return ResultStore(spark, destination).save_run(
        PAGE_CONVERSION, rates, (source, start_date, end_date, *flow)
    )


def page_flow_funnel(
    spark: SparkSession, source: str, flow: Sequence[int] = CHECKOUT_FLOW
) -> DataFrame:
    """Count the sessions that reach each stage of the flow in order, allowing other pages between stages."""
    return flow_funnel(read_actions(spark, source), flow)
