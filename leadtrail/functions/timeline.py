"""Skew-safe window functions over each customer's rows in time order.

Non-hot keys use a regular window, which processes all rows of a customer in one task. Hot keys
are split into hourly slices. Each slice is windowed independently, then combined with the result
of a second window over one summary row per slice. Both paths scale their task count with the input.

This also supports as-of joins: union both sides and apply :class:`PreviousValue`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadtrail.functions.dates import time_bucket
from leadtrail.functions.frames import alias_columns
from leadtrail.functions.skew import HotKeys, repartition_for_window
from leadtrail.session import small_tasks, materialize_to_parquet

Condense = Callable[[DataFrame], DataFrame]

_SLICE = "_slice"
_SLICE_SECONDS = 3600
_NULL_TIME_SLICE = -(2**62)


@dataclass(frozen=True)
class TimelineFunction(ABC):
    """Base class for window functions that evaluate ``value`` over the other rows of a timeline."""

    value: Column

    @abstractmethod
    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression, partitioned by ``keys`` and ordered by ``order``."""

    @abstractmethod
    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that summarizes one slice."""

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Combine the result from the row's own slice with the result from the other slices."""
        return F.coalesce(within_slice, across_slices)


class PreviousValue(TimelineFunction):
    """The last non-null value in the preceding rows."""

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            _preceding_rows_window(keys, order)
        )

    def summary(self, order: Sequence[str]) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


class NextValue(TimelineFunction):
    """The first non-null value in the following rows."""

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Reversing the order keeps this linear; Spark rescans a forward frame for every row.
        desc_order = [F.desc(column) for column in order]
        return F.last(self.value, ignorenulls=True).over(
            _preceding_rows_window(keys, desc_order)
        )

    def summary(self, order: Sequence[str]) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), F.struct(*order)))


class PrecedingSum(TimelineFunction):
    """The running sum of the preceding rows, or 0 for the first row."""

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return F.coalesce(
            F.sum(self.value).over(_preceding_rows_window(keys, order)), F.lit(0)
        )

    def summary(self, order: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return within_slice + across_slices


def with_timeline_columns(
    rows: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    looks: Mapping[str, TimelineFunction],
    also_by: Sequence[str] = (),
    condense: Condense | None = None,
    finish: Condense | None = None,
) -> DataFrame:
    """Add one column per window function in ``looks``.

    Args:
        rows: The input rows for all timelines.
        hot_keys: The timeline's partition column and its hot values, which are sliced by time.
        order: A timestamp column, sorted nulls first, followed by tie-breakers.
        looks: Maps each output column name to its window function.
        also_by: Additional partition columns. They must not be null.
        condense: Merges duplicate rows without changing their columns. Applied only to hot keys,
            because time slicing cannot split duplicates that share a timestamp.
        finish: A post-processing step that handles each timeline independently. Applied to hot
            and non-hot keys separately, so non-hot rows keep their partitioning and avoid
            another shuffle.
    """
    finish = finish or (lambda df: df)
    keys = [hot_keys.column, *also_by]
    window_cols = {name: func.over(keys, order) for name, func in looks.items()}
    if not hot_keys:
        return finish(
            repartition_for_window(rows, hot_keys.other_rows, keys).withColumns(
                window_cols
            )
        )
    hot_df = rows.filter(hot_keys.matches()).transform(condense or (lambda df: df))
    with small_tasks(rows.sparkSession, hot_keys.hot_rows):
        hot_df = materialize_to_parquet(hot_df)
    hot_result = finish(
        _apply_sliced_window(hot_df, hot_keys.hot_rows, keys, order, looks)
    )
    non_hot_df = rows.filter(~hot_keys.matches() | F.isnull(hot_keys.column))
    return finish(
        repartition_for_window(non_hot_df, hot_keys.other_rows, keys).withColumns(
            window_cols
        )
    ).unionByName(hot_result)


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Use as the ``condense`` step when duplicates do not affect the result."""
    return rows.distinct()


def _apply_sliced_window(
    rows: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[str],
    looks: Mapping[str, TimelineFunction],
) -> DataFrame:
    # Put the slice first: Spark sorts fastest on the first key, and hot ids have low cardinality.
    slice_keys = [_SLICE, *keys]
    slice_index = F.coalesce(
        time_bucket(order[0], _SLICE_SECONDS), F.lit(_NULL_TIME_SLICE)
    )
    sliced = repartition_for_window(
        rows.withColumn(_SLICE, slice_index), row_count, slice_keys
    )

    summaries = sliced.groupBy(*slice_keys).agg(
        *[func.summary(order).alias(name) for name, func in looks.items()]
    )
    cross_slice_cols = {
        name: replace(func, value=F.col(name)).over(keys, [_SLICE])
        for name, func in looks.items()
    }
    cross_slice_df = summaries.select(
        *slice_keys, F.struct(*alias_columns(cross_slice_cols)).alias("_outside")
    )

    result_cols = {
        name: func.combine(func.over(slice_keys, order), F.col("_outside")[name])
        for name, func in looks.items()
    }
    # Force a sort-merge join: Spark underestimates the materialized hot rows and would broadcast them.
    joined = sliced.join(cross_slice_df.hint("merge"), slice_keys)
    return joined.withColumns(result_cols).drop(_SLICE, "_outside")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
