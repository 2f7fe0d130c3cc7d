"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.frames import explode_records
from leadtrail.functions.skew import HotKeys, lookup_join
from leadtrail.session import Scratch, materialize_to_parquet


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per ``node`` in the edge list, labelled with its connected ``component``.

    Each iteration relabels every node with the lowest-hash id among itself and its neighbours,
    then drops the resulting self-loops. This shrinks the graph by a constant factor on average,
    regardless of topology, so a path of n edges needs about log n iterations.
    """
    endpoints = F.col(src_col), F.col(dst_col)
    with Scratch() as scratch:
        edges = scratch.store(
            input_edges.select(
                explode_records(
                    {"node": a, "neighbour": b} for a, b in (endpoints, endpoints[::-1])
                )
            )
        )
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                scratch.store(_compute_component_labels(edges, number=len(mappings)))
            )
            edges, previous_edges = (
                scratch.store(_contract_edges(edges, mappings[-1])),
                edges,
            )
            scratch.release(previous_edges)
        return materialize_to_parquet(_compose_label_mappings(mappings))


def _compute_component_labels(edges: DataFrame, number: int) -> DataFrame:
    def build_sort_key(column: str) -> Column:
        node_hash = F.xxhash64(F.lit(number), column)
        return F.struct(node_hash.alias("draw"), F.col(column).alias("name"))

    label = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))["name"]
    if number % 2:
        # Labelling each leaf with its neighbour's id collapses a star at once instead of halving it.
        # Two adjacent leaves would just swap labels, so this only runs every other iteration.
        is_leaf = F.min("neighbour") == F.max("neighbour")
        label = F.when(is_leaf, F.min("neighbour")).otherwise(label)
    return edges.groupBy("node").agg(label.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge. Edges are symmetric, so both columns share hot keys."""
    hot_keys = HotKeys.of(edges, "node")
    for _ in ("node", "neighbour"):
        edges = hot_keys.join(edges, mapping).select(
            F.col("neighbour").alias("node"), F.col("component").alias("neighbour")
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def _compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the label mappings in reverse order, so only one join is as large as the graph."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(mapping, final_labels, "left", on=["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
