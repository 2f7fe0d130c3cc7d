"""Exact ranks and quantiles, computed without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.session import materialize_to_parquet

_HASH_BITS = 64
_BUCKET_BITS = 10
_BAND_BITS = 10


def rank_report(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort a report with one row per campaign or channel and add the row number as ``position``."""
    position = F.row_number().over(Window.orderBy(*order_cols)).cast("long")
    return df.withColumn("position", position).orderBy(*order_cols)


def add_random_rank(
    df: DataFrame, group_keys: Sequence[str], unique_key: str, seed: int
) -> DataFrame:
    """Add ``rank``, a seeded 1-based random rank within each group, and ``group_size``.

    Rows are ordered by a hash of their key, whose leading bits split each group into even buckets.
    A row's rank is its row number within its bucket plus the sizes of the preceding buckets.
    """
    key_hash = F.xxhash64(F.lit(seed), unique_key)
    bucket_keys = [*group_keys, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", F.shiftright(key_hash, _HASH_BITS - _BUCKET_BITS)
    )

    group_window = Window.partitionBy(*group_keys)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            F.sum("count").over(group_window).alias("group_size"),
            (
                F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count")
            ).alias("_offset"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(key_hash, unique_key)
    )
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn("rank", F.col("_offset") + rank_in_bucket)
        .drop("_bucket", "_offset")
    )


def summarize_histogram(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
    others: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with exact percentiles of ``value`` and the aggregates in ``others``.

    The ``weight`` column holds the frequency of each integer value. Percentiles use the
    nearest-rank method: percentile p is the value at rank ceil(p / 100 * group size). Cumulative
    weights are computed at two levels: across a group's bands of 1,024 values and within each band.
    """
    band_keys = [*group_keys, "_band"]
    band = F.shiftright(F.coalesce(value, F.lit(0)), _BAND_BITS)
    banded = materialize_to_parquet(histogram).withColumn("_band", band)
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        banded.groupBy(*band_keys)
        .agg(F.sum(weight).alias("_own"))
        .select(
            *band_keys,
            F.sum("_own").over(group_window).alias("_size"),
            (F.sum("_own").over(group_window.orderBy("_band")) - F.col("_own")).alias(
                "_before"
            ),
        )
    )
    band_running_sum = F.sum(weight).over(Window.partitionBy(*band_keys).orderBy(value))
    cumulative = banded.join(offsets, band_keys).withColumn(
        "_so_far", F.col("_before") + band_running_sum
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col(weight) > 0) & (
            F.col("_so_far") * 100 >= F.col("_size") * percent
        )
        return F.min(F.when(reaches_rank, F.col(value)))

    return cumulative.groupBy(*group_keys).agg(
        *others,
        *[percentile(percent).alias(name) for name, percent in percentiles.items()],
    )
