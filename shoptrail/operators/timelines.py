"""Skew-aware window functions over sessions or users, any of which may be too large for one task.

Ordinary groups use a plain window, which costs one shuffle. Hot groups need extra steps to get the same result:
duplicate rows are collapsed into one with a count, and the group is split into time slices. Each slice is sorted
independently, and only the one or two boundary or aggregate rows that other slices need are shuffled by group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    row_number,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from shoptrail.functions.nulls import filter_not_null
from shoptrail.operators.joins import skewed_join
from shoptrail.operators.skew import find_hot_keys

SLICE_S = 1800

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timelines:
    """Grouped rows, where each row has a time `slice` and represents `copies` consecutive identical rows."""

    group: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, time_col: str, ticks_per_second: int = 1
    ) -> "Timelines":
        """Group `rows` by `key`, dropping null keys and times. `ticks_per_second` is the resolution of `time_col`.

        Select only the required columns first, since rows are duplicates only if they match on every column.
        """
        hot_keys = find_hot_keys(rows, key)
        valid_rows = filter_not_null(rows.filter(f"{key} IS NOT NULL"), time_col)
        valid_rows = valid_rows.selectExpr(
            "*", f"floor({time_col} / {SLICE_S * ticks_per_second}) AS slice"
        )
        if not hot_keys:
            return cls((key,), valid_rows.selectExpr("*", "1L AS copies"), None)
        is_hot = col(key).isin(hot_keys)
        hot_rows = (
            valid_rows.filter(is_hot)
            .groupBy(valid_rows.columns)
            .agg(F.expr("count(*) AS copies"))
        )
        return cls(
            (key,), valid_rows.filter(~is_hot).selectExpr("*", "1L AS copies"), hot_rows
        )

    def rows(self) -> DataFrame:
        """Return the rows of all groups."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def apply(self, transform: Step, hot_transform: Step | None = None) -> "Timelines":
        """Apply `transform` to the rows, using `hot_transform` for hot groups if provided."""
        hot = None if self.hot is None else (hot_transform or transform)(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot)

    def split_by(self, *columns: str) -> "Timelines":
        """Add `columns` to the grouping key, so each subgroup is ordered independently."""
        return replace(self, group=(*self.group, *columns))

    def join(self, lookup: DataFrame) -> "Timelines":
        """Inner-join a lookup with one row per group. For ordinary groups, later windows reuse the join's shuffle."""
        return self.apply(
            lambda rows: rows.join(lookup.hint("shuffle_hash"), list(self.group)),
            lambda rows: skewed_join(rows, lookup, self.group),
        )

    def with_following(
        self, order_by: Sequence[str], fields: Sequence[str], depth: int = 1
    ) -> "Timelines":
        """Add the `fields` of the group's next `depth` rows as structs `next_1`, `next_2`, ... (null past the end).

        `order_by` must start with the time column, and only identical rows may tie.
        """
        group_window = Window.partitionBy(*self.group).orderBy(*order_by)

        def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                f"next_{offset}": lead(struct(*fields), offset).over(window)
                for offset in range(1, depth + 1)
            }

        def apply_by_slice(rows: DataFrame) -> DataFrame:
            slice_window = Window.partitionBy(*self.group, "slice").orderBy(*order_by)
            with_leads = rows.withColumns(
                {
                    **build_lead_columns(slice_window),
                    "_opens": row_number().over(slice_window) <= depth,
                }
            )
            with_leads = with_leads.selectExpr("*", f"next_{depth} IS NULL AS _closes")
            boundary_rows = with_leads.filter("_opens OR _closes").withColumns(
                build_lead_columns(group_window)
            )
            return (
                with_leads.filter("NOT _closes")
                .unionByName(boundary_rows.filter("_closes"))
                .drop("_opens", "_closes")
            )

        return self.apply(
            lambda rows: rows.withColumns(build_lead_columns(group_window)),
            apply_by_slice,
        )

    def with_earlier_max(
        self, order_col: str, exprs: Mapping[str, str], inclusive: bool = False
    ) -> "Timelines":
        """Add a column per entry in `exprs` with its maximum over the group's rows that have a lower `order_col`.

        `order_col` must be an integer column that increases with time. With `inclusive`, ties are included too.
        """

        def build_max_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(order_col)
            window = window.rangeBetween(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1
            )
            return {
                name: F.expr(f"max({expr})").over(window)
                for name, expr in exprs.items()
            }

        def apply_by_slice(rows: DataFrame) -> DataFrame:
            with_prior_max = self._across_slices(
                rows, F.max, exprs, self._earlier_slices()
            )
            return with_prior_max.withColumns(
                {
                    name: greatest(name, slice_max)
                    for name, slice_max in build_max_columns(
                        *self.group, "slice"
                    ).items()
                }
            )

        return self.apply(
            lambda rows: rows.withColumns(build_max_columns(*self.group)),
            apply_by_slice,
        )

    def with_running_sum(self, order_col: str, exprs: Mapping[str, str]) -> "Timelines":
        """Add a column per entry in `exprs` with its running sum in the group through the current `order_col` value."""

        def build_sum_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(order_col)
            return {
                name: F.expr(f"sum({expr})").over(window)
                for name, expr in exprs.items()
            }

        def apply_by_slice(rows: DataFrame) -> DataFrame:
            totals = {
                name: zeroifnull(name) + slice_sum
                for name, slice_sum in build_sum_columns(*self.group, "slice").items()
            }
            return self._across_slices(
                rows, F.sum, exprs, self._earlier_slices()
            ).withColumns(totals)

        return self.apply(
            lambda rows: rows.withColumns(build_sum_columns(*self.group)),
            apply_by_slice,
        )

    def with_group_min(self, exprs: Mapping[str, str]) -> "Timelines":
        """Add a column per entry in `exprs` with its minimum over the whole group."""
        group_window = Window.partitionBy(*self.group)
        min_columns = {
            name: F.expr(f"min({expr})").over(group_window)
            for name, expr in exprs.items()
        }
        return self.apply(
            lambda rows: rows.withColumns(min_columns),
            lambda rows: self._across_slices(rows, F.min, exprs, group_window),
        )

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.group)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _across_slices(
        self,
        rows: DataFrame,
        agg_func: Callable[..., Column],
        exprs: Mapping[str, str],
        window: WindowSpec,
    ) -> DataFrame:
        """Aggregate each expression per slice, then over a `window` of slices, and join the results back to `rows`."""
        keys = [*self.group, "slice"]
        per_slice = rows.groupBy(keys).agg(
            *[agg_func(F.expr(expr)).alias(name) for name, expr in exprs.items()]
        )
        return rows.join(
            per_slice.select(
                *keys, *[agg_func(name).over(window).alias(name) for name in exprs]
            ),
            keys,
        )


def number_runs(
    spans: DataFrame, group_col: str, start_col: str, end_col: str, max_gap_s: int
) -> DataFrame:
    """Sessionize time spans by adding `run_no`, from 1 per group. A gap longer than `max_gap_s` starts a new run.

    Spans may overlap. Build them by aggregating events into buckets of `max_gap_s`, since a run cannot be split within
    a bucket. Each group then has only a few spans per hour, regardless of its event count.
    """
    window = Window.partitionBy(group_col).orderBy(start_col, end_col)
    prior_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_run = (
        unix_millis(start_col) - unix_millis(prior_max_end) <= max_gap_s * 1000
    )
    flagged = spans.withColumn("run_no", when(is_same_run, 0).otherwise(1))
    return flagged.withColumn("run_no", F.sum("run_no").over(window))
