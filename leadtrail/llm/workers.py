"""Helpers for running vectorised Python functions over documents in size-limited Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadtrail.llm.columns import text_or_empty
from leadtrail.session import get_unset_defaults

SLICE_BYTES = 2**20

_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Default to small Arrow batches and add this package to the workers' ``PYTHONPATH``.

    The path only helps workers that share the driver's filesystem. Others need the package
    installed or shipped with ``--py-files``.
    """
    for name, value in get_unset_defaults(spark, _BATCH_DEFAULTS).items():
        spark.conf.set(name, value)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])


def map_batches(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    values: Column,
) -> Column:
    """Apply ``function`` to ``values`` as an Arrow UDF. It must return one result per value."""
    configure_workers(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return function(batch)

    return F.arrow_udf(apply, result_type)(values)


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF. It must return one result per text.

    Each call receives complete, non-null texts totalling at most ``slice_bytes`` plus one text.
    """
    configure_workers(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, _slice_texts(batch, slice_bytes))

    return F.arrow_udf(apply, result_type)(text_or_empty())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to record batches of complete groups, sorted by ``keys``.

    ``df`` must already be partitioned by ``keys``, which must be numeric and non-null. Unlike
    ``applyInArrow``, a single call processes many small groups.
    """
    configure_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            values = np.array([batch[key].to_numpy() for key in keys])
            if last_group_start := int((values == values[:, -1:]).all(axis=0).argmax()):
                yield function(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield function(pa.concat_batches(buffered))

    return df.sortWithinPartitions(*keys).mapInArrow(apply, schema)


def _slice_texts(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].cast(pa.string())
