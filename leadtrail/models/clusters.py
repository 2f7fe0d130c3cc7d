"""Behavioural customer segmentation with k-means.

The features are four small counts, so many customers share a feature vector. Clustering is
deterministic and runs on all distinct vectors, weighted by customer count. Multiple k-means runs
share each pass over the data, and only their centroids are collected to the driver.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import activity_aggregates, total, sum_columns
from leadtrail.session import checkpoint_dataframe

FEATURE_COLUMNS = ("impressions", "clicks", "leads", "product_families")

_KMEANS_RUNS = 8
_MAX_PASSES = 300

Centroids = list[list[float]]


class Segmentation(NamedTuple):
    """Per-customer counts and cluster assignments (``members``) and cluster profiles (``clusters``)."""

    members: DataFrame
    clusters: DataFrame


def engagement_counts(
    customers: DataFrame, marketing: DataFrame, products: DataFrame
) -> DataFrame:
    """Count impressions, clicks, leads and distinct product families per customer in ``customers``."""
    families = products.select("customer_id", "product_family").distinct()
    known_customers = customers.select("customer_id", F.lit(True).alias("listed"))
    return (
        union_by_name([known_customers, marketing, families])
        .groupBy("customer_id")
        .agg(
            *activity_aggregates(),
            F.count("product_family").alias("product_families"),
            F.bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .select("customer_id", *FEATURE_COLUMNS)
    )


def segment_customers(
    counts: DataFrame, num_clusters: int = 6, seed: int = 42
) -> Segmentation:
    """Cluster customers on their log-transformed, standardised :func:`engagement_counts`.

    Clusters are numbered from the least to the most engaged.
    """
    counts = checkpoint_dataframe(counts)
    points = checkpoint_dataframe(
        counts.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("customers"))
    )
    cluster = _fit_kmeans(points, num_clusters, seed).cast("long").alias("cluster")
    profiles = points.groupBy(cluster).agg(
        *sum_columns(["customers"]),
        *[
            _weighted_mean(F.col(name).cast("double")).alias(f"mean_{name}")
            for name in FEATURE_COLUMNS
        ],
        *[
            _weighted_mean(F.log1p(name)).alias(f"mean_log_{name}")
            for name in FEATURE_COLUMNS
        ],
    )
    return Segmentation(counts.select("*", cluster), profiles)


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> Column:
    """Return a cluster assignment expression from the best of several k-means runs."""
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    variance_exprs = [
        _weighted_mean(x * x) - _weighted_mean(x) ** 2 for x in log_features
    ]
    num_points, *variances = points.agg(F.count("*"), *variance_exprs).first()
    if not num_points:
        return F.lit(0)
    point = F.array(
        *[x / (v**0.5 if v > 1e-12 else 1.0) for x, v in zip(log_features, variances)]
    )
    scaled = points.withColumn("point", point)
    centroids = _run_lloyd_iterations(
        scaled, _init_centroids(scaled, min(num_clusters, num_points), seed)
    )
    return _nearest_centroid_index(
        _squared_distances(point, F.lit(sorted(centroids, key=sum)))
    )


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Centroids]:
    """Initialise each run with weighted k-means++, sampling by the smallest hash-based exponential key."""
    runs: list[Centroids] = [[] for _ in range(_KMEANS_RUNS)]
    weight = F.col("customers") * F.coalesce(F.array_min("distances"), F.lit(1.0))
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "attempt", F.size("centres"), *FEATURE_COLUMNS), 12
    )
    sample_key = F.try_divide(-F.log((bits + 0.5) / 2.0**52), weight)
    for _ in range(num_clusters):
        sampled = (
            _with_centroid_distances(points, runs)
            .groupBy("attempt")
            .agg(F.min_by("point", sample_key))
        )
        for run_id, point in sampled.collect():
            runs[run_id].append(point)
    return runs


def _run_lloyd_iterations(points: DataFrame, runs: list[Centroids]) -> Centroids:
    """Run Lloyd's algorithm and pick the converged run with most non-empty clusters, then lowest error."""
    mean = F.array(
        *[_weighted_mean(F.col("point")[axis]) for axis in range(len(FEATURE_COLUMNS))]
    )
    error = F.sum(F.array_min("distances") * F.col("customers"))
    converged_runs = []
    for _ in range(_MAX_PASSES):
        groups = _with_centroid_distances(points, runs).groupBy(
            "attempt", _nearest_centroid_index(F.col("distances"))
        )
        rows, active_runs = sorted(groups.agg(mean, error).collect()), []
        for run_id, centroids in enumerate(runs):
            _, cluster_ids, means, errors = zip(
                *(row for row in rows if row.attempt == run_id)
            )
            new_centroids = np.array(centroids)
            new_centroids[list(cluster_ids)] = means
            if np.allclose(new_centroids, centroids, rtol=0, atol=1e-6):
                converged_runs.append(
                    (-len(cluster_ids), round(sum(errors), 6), centroids)
                )
            else:
                active_runs.append(new_centroids.tolist())
        if not (runs := active_runs):
            break
    if not converged_runs:
        warnings.warn(
            f"k-means has not converged after {_MAX_PASSES} passes", stacklevel=2
        )
        return runs[0]
    return min(converged_runs)[2]


def _with_centroid_distances(points: DataFrame, runs: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and run, with the squared ``distances`` to that run's centroids."""
    centroids_by_run = F.from_json(
        F.lit(json.dumps(runs)), "array<array<array<double>>>"
    )
    exploded = points.select(
        "*", F.posexplode(centroids_by_run).alias("attempt", "centres")
    )
    return exploded.withColumn(
        "distances", _squared_distances(F.col("point"), F.col("centres"))
    )


def _squared_distances(point: Column, centroids: Column) -> Column:
    axes = range(len(FEATURE_COLUMNS))
    return F.transform(
        centroids, lambda centroid: sum((point[i] - centroid[i]) ** 2 for i in axes)
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)) - 1


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("customers")) / total("customers")
