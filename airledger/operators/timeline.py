"""Window calculations over each key's ordered rows, including hot keys that are too large for one task.

A window puts all rows of a key in one task. :class:`SlicedTimeline` produces the same results by splitting the key
into slices, and :func:`apply_over_timelines` uses it for hot keys only.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName
from airledger.functions.times import DAY, HOUR, time_bucket
from airledger.sources.scratch import Scratch

SLICE = "_slice"
_LANE = "_lane"
_IS_SLICE_START = "_opens_slice"
_TYPICAL_HISTORY_SECONDS = 90 * DAY

HOT_KEY_ROWS = 20_000
"""Keys with more rows than this are sliced."""


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines it with the carry-over from earlier slices."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum. ``value`` must be non-null."""
    return RunningAggregate(
        value, F.sum, lambda slice_sum, carry_over: slice_sum + F.zeroifnull(carry_over)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``key`` and sorted by ``order``, which must be unique within a key.

    ``previous`` and ``running`` add one column per keyword argument.
    """

    key: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    @property
    def partition(self) -> list[str]:
        """The window partition columns, which any upstream aggregation must preserve."""
        return list(self.key)

    def reversed(self) -> "Timeline":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def previous(self, rows: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add the previous row's values, or null for a key's first row."""
        window = self._window(self.partition, self.order)
        return rows.withColumns(
            {name: F.lag(value).over(window) for name, value in values.items()}
        )

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running sums, maxima or minima."""
        running_window = self._window(self.partition, self.order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(running_window)
                for name, spec in aggregates.items()
            }
        )

    def _window(self, partition: Sequence[str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*partition).orderBy(
            *(map(F.desc, order) if self.descending else order)
        )


class SlicedTimeline(Timeline):
    """A timeline sub-partitioned by a ``SLICE`` column, which must be non-null and non-decreasing along ``order``.

    Each slice is computed independently. A key's slice boundary rows then share a window partition (null ``_LANE``)
    to propagate values across slices, while all other rows stay partitioned by slice. A task therefore holds either
    one slice, or up to two rows per slice of one key.
    """

    @property
    def partition(self) -> list[str]:
        return [*self.key, SLICE]

    def previous(self, rows: DataFrame, **values: ColumnOrName) -> DataFrame:
        slice_window = self._window(self.partition, self.order)
        boundary_window = self._window([*self.key, _LANE], self.order)
        is_slice_start = F.lag(SLICE).over(slice_window).isNull()
        lag_columns = {
            name: F.when(
                F.col(_IS_SLICE_START), F.lag(value).over(boundary_window)
            ).otherwise(F.col(name))
            for name, value in values.items()
        }
        return (
            super()
            .previous(rows, **values)
            .withColumns(
                {
                    _IS_SLICE_START: is_slice_start,
                    _LANE: F.when(~is_slice_start, F.lead(SLICE).over(slice_window)),
                }
            )
            .withColumns(lag_columns)
            .drop(_IS_SLICE_START, _LANE)
        )

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        slice_window = self._window(self.partition, self.order)
        prior_slices_window = self._window([*self.key, _LANE], [SLICE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        full_slice_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_slice_end = F.col(_LANE).isNull()
        carry_over_columns, combined_columns = {}, {}
        for name, spec in aggregates.items():
            carry_over_columns[f"_before_{name}"] = F.when(
                is_slice_end, spec.aggregate(name).over(prior_slices_window)
            )
            combined_columns[name] = spec.combine(
                F.col(name), F.max(f"_before_{name}").over(full_slice_window)
            )
        return (
            super()
            .running(rows, **aggregates)
            .withColumn(_LANE, F.lead(SLICE).over(slice_window))
            .withColumns(carry_over_columns)
            .withColumns(combined_columns)
            .drop(_LANE, *carry_over_columns)
        )


def apply_over_timelines(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform`` to each key's timeline. The key must be non-null, and ``order`` must start with a timestamp.

    A single count by key detects hot keys, such as the default address that many aircraft send, and only their
    rows are sliced. All other rows are shuffled once, regardless of how many steps ``transform`` has.
    """
    hot_key_counts = rows.groupBy(key).count().filter(F.col("count") > hot_key_rows)
    hot_keys, metrics = Scratch(rows.sparkSession).save_and_measure(
        hot_key_counts, largest=F.max("count")
    )
    if not metrics["largest"]:
        return transform(rows.repartition(key), Timeline([key], order))
    sliced_rows = rows.join(hot_keys, key, "left_semi").withColumn(
        SLICE, time_bucket(order[0], _slice_seconds(metrics["largest"]))
    )
    unsliced_result = transform(
        rows.join(hot_keys, key, "left_anti").repartition(key), Timeline([key], order)
    )
    return unsliced_result.unionByName(
        transform(sliced_rows, SlicedTimeline([key], order)).drop(SLICE)
    )


def _slice_seconds(key_row_count: int) -> int:
    """Return the slice duration, capped at an hour. Tasks balance best when slice count roughly equals rows per slice."""
    return min(HOUR, math.ceil(_TYPICAL_HISTORY_SECONDS / math.sqrt(key_row_count)))
