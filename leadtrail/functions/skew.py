"""Data skew handling: distribute the rows of hot keys across tasks.

Anonymous visitors, branch terminals and bots share customer ids, so one id can account for a large
part of a table. Aggregations tolerate this because they partially aggregate before the shuffle.
Joins and windows do not, so they use :class:`HotKeys` to detect and split these keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from leadtrail.session import (
    estimated_bytes,
    get_shuffle_partitions,
    estimate_num_tasks,
)

# Minimum share of all rows for a key to be hot. Defaults to half of one shuffle partition's share.
MIN_SHARE_SETTING = "spark.leadtrail.skew.minShare"

_SAMPLE_BYTES_PER_PARTITION = 20_000
_MIN_SAMPLE_FRACTION = 0.001
# A share estimated from fewer sampled rows than this is treated as sampling noise.
_MIN_SAMPLE_COUNT = 10
_SALT_BUCKETS_PER_PARTITION = 4
_COPIES_PER_CHUNK = 100_000
_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` too frequent for one task, with their salt bucket counts (``pieces``).

    ``hot_rows`` and ``other_rows`` are estimated row counts for hot and non-hot keys. These
    statistics only affect partitioning. Results are the same whichever keys are treated as hot.
    """

    column: str
    pieces: Mapping[str | int, int]
    hot_rows: int = 0
    other_rows: int = 0

    @classmethod
    def of(cls, rows: DataFrame, column: str = "customer_id") -> HotKeys:
        """Estimate the hot keys from a sample. There are at most ``1 / minShare`` of them."""
        spark = rows.sparkSession
        keys = rows.select(column).filter(F.col(column).isNotNull())
        size_bytes = max(estimated_bytes(keys), 1)
        num_partitions = get_shuffle_partitions(spark)
        min_share = float(spark.conf.get(MIN_SHARE_SETTING, str(0.5 / num_partitions)))
        fraction = max(
            num_partitions * _SAMPLE_BYTES_PER_PARTITION / size_bytes,
            _MIN_SAMPLE_FRACTION,
        )
        fraction = min(fraction, 1.0)
        # The rollup adds the total sample size under the null key.
        counts = keys.sample(fraction, seed=0).rollup(column).count()
        top_counts = dict(
            counts.orderBy(F.desc("count")).take(math.ceil(1 / min_share) + 1)
        )
        sample_size = top_counts.pop(None, 0)
        buckets_by_key = {
            key: math.ceil(
                count / sample_size * num_partitions * _SALT_BUCKETS_PER_PARTITION
            )
            for key, count in top_counts.items()
            if count >= max(min_share * sample_size, _MIN_SAMPLE_COUNT)
        }
        hot_count = sum(top_counts[key] for key in buckets_by_key)
        return cls(
            column,
            buckets_by_key,
            round(hot_count / fraction),
            round((sample_size - hot_count) / fraction),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self) -> Column:
        """True for rows with a hot key."""
        return F.col(self.column).isin(*self.pieces)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Join the skewed ``rows`` to a ``lookup`` that has one row per join key.

        Hot keys are salted with a row hash, which distributes rows from a single input partition,
        plus the partition id, which distributes exact duplicates. Both are stable across task
        retries. Only the lookup rows of hot keys are replicated. A right join can therefore return
        an unmatched lookup row more than once, so it must be followed by an aggregation that
        ignores duplicates.
        """
        on = [self.column, *extra_keys]
        if not self:
            return rows.join(lookup, on, how)
        buckets_by_key = F.create_map(
            *[F.lit(item) for pair in self.pieces.items() for item in pair]
        )
        num_buckets = F.when(
            self.matches(), buckets_by_key[F.col(self.column)]
        ).otherwise(1)
        atomic_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = F.when(self.matches(), F.hash(*atomic_cols).cast("long")).otherwise(
            0
        )
        salted = rows.withColumn(
            _SALT, F.pmod(row_hash + F.spark_partition_id(), num_buckets)
        )
        replicated = lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Detect hot keys in the first join column of ``rows``, then apply :meth:`HotKeys.join`."""
    return HotKeys.of(rows, on[0]).join(rows, lookup, how, on[1:])


def repartition_for_window(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition about ``row_count`` rows into fixed-size partitions for a window over ``keys``.

    By default, Spark coalesces partitions by compressed size, down to one per core, and never
    splits window partitions. Input that fits in one task per core is therefore returned unchanged.
    """
    spark = rows.sparkSession
    num_partitions = estimate_num_tasks(spark, row_count)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > min_partitions
        else rows
    )


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str | None = None
) -> DataFrame:
    """Repeat each row by its ``count_col`` value, optionally adding a 0-based ``index_col``.

    Only rows with very large counts are shuffled, to spread their explode across tasks.
    """
    count, start = F.col(count_col), F.col("_start")
    single_chunk = rows.filter(count.between(1, _COPIES_PER_CHUNK)).withColumn(
        "_start", F.lit(0)
    )
    multi_chunk = (
        rows.filter(count > _COPIES_PER_CHUNK)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_start")
    )
    indices = F.sequence(start, F.least(count, start + _COPIES_PER_CHUNK) - 1)
    repeated = single_chunk.unionByName(multi_chunk).withColumn(
        index_col or "_copy", F.explode(indices)
    )
    return repeated.drop(count_col, "_start", "_copy")
