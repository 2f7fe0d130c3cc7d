"""Helpers for combining and reshaping DataFrames and columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def constant_rows(
    spark: SparkSession, column: str, values: Iterable[str | bool]
) -> DataFrame:
    """Create one row per value. Union with an aggregation's input to ensure those groups appear."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def alias_columns(columns: Mapping[str, Column | str | int]) -> list[Column]:
    """Alias each value with its key. Values that are not columns become literals."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Return a generator for ``select`` that explodes each input row into one row per record."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by several named grouping sets in one pass.

    The first output column, ``level``, holds the grouping set's name. Keys not in the set are null.
    """
    keys = list(
        dict.fromkeys(key for columns in grouping_sets.values() for key in columns)
    )

    def grouping_id(columns: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in columns
        )

    level_names = [
        F.when(F.grouping_id() == grouping_id(columns), name)
        for name, columns in grouping_sets.items()
    ]
    grouped = df.groupingSets(list(grouping_sets.values()), *keys)
    result = grouped.agg(*aggregates, F.coalesce(*level_names).alias("level"))
    return result.select("level", *result.columns[:-1])
