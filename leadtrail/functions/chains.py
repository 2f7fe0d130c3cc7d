"""Solve absorbing Markov chains using the fundamental matrix of expected visits, (I - Q)^-1.

The matrix is the sum of all powers of Q. It is computed with sparse joins, so neither the driver
nor any task holds the whole chain. Repeated squaring doubles the steps covered per iteration: a
chain that takes 1,000 steps to converge needs 10 iterations instead of 1,000 vector updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import total, sum_columns
from leadtrail.session import Scratch, get_shuffle_partitions, materialize_to_parquet

_TOLERANCE = 1e-13


def compute_absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Return each start state's ``success`` probability and expected self-visits (``own_visits``).

    ``transitions`` has columns ``state``, ``target`` and ``chance``. A null target means success,
    and a state's remaining probability mass goes to failure. Every state must be able to reach
    one of these two absorbing states.
    """
    target, visits = F.col("target"), F.col("visits")
    with Scratch() as scratch:
        matrix = scratch.store(transitions.withColumn("visits", F.col("chance")))
        while matrix.agg(total("chance")).first()[0] > _TOLERANCE:
            matrix, previous_matrix = scratch.store(_double_steps(matrix)), matrix
            scratch.release(previous_matrix)
        return materialize_to_parquet(
            matrix.groupBy("state").agg(
                total(F.when(target.isNull(), visits)).alias("success"),
                (1 + total(F.when(target == F.col("state"), visits))).alias(
                    "own_visits"
                ),
            )
        )


def _double_steps(matrix: DataFrame) -> DataFrame:
    """Advance transition probabilities (``chance``) and cumulative ``visits`` from n to 2n steps."""
    # The join has a large fan-out, so Spark must not coalesce it into a few partitions.
    num_partitions = get_shuffle_partitions(matrix.sparkSession)
    left = matrix.select(
        "state", F.col("target").alias("via"), F.col("chance").alias("there")
    )
    right = matrix.withColumnRenamed("state", "via")
    weighted_cols = [
        (F.col("there") * F.col(name)).alias(name) for name in ("chance", "visits")
    ]
    product_terms = (
        left.repartition(num_partitions, "via")
        .join(right, "via")
        .select("state", "target", *weighted_cols)
    )
    all_terms = union_by_name([product_terms, matrix.drop("chance")])
    return all_terms.groupBy("state", "target").agg(*sum_columns(["chance", "visits"]))
