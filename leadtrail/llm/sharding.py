"""Shard documents by hierarchical weighted rendezvous hashing, using only built-in functions.

Each row is assigned a region, then a rack, then a shard. At each level, every child is scored as
``ln(u) / weight``, where ``u`` is a hash of the row's id and the child's name, and the highest
score wins. This selects children in proportion to their weights, as in Weil et al., "CRUSH" (2006).

A child's score is independent of its siblings, so when weights change, rows move only into or out
of subtrees whose weight changed. Adding a shard in a new region moves rows only to that shard.
Adding one to an existing rack increases the weight of that rack and its region, so all of their
shards receive rows.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.functions.skew import repeat_rows
from leadtrail.llm.columns import let, with_struct_fields
from leadtrail.session import materialize_to_parquet

LEVELS = ("region", "rack", "shard")

# Slots are numbered independently in about this many buckets, whose start offsets are broadcast.
_SLOT_BUCKETS = 2**16


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. It receives rows in proportion to its weight."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def assign_shard(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a struct of the ``region``, ``rack`` and ``shard`` assigned to ``key``."""
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    if any(not 0 <= leaf.weight < math.inf for leaf in tree) or not any(
        x.weight for x in tree
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    schema = "string"
    for _ in LEVELS:
        schema = f"array<struct<name:string, weight:double, children:{schema}>>"
    tree_json = json.dumps(_nodes([leaf for leaf in tree if leaf.weight]))
    return _descend_tree(key, F.from_json(F.lit(tree_json), schema))


def place(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns without a shuffle.

    Placement depends only on ``doc_id`` and the tree. Rows with the same id share a shard, as do
    rows with a null id.
    """
    return with_struct_fields(docs, assign_shard(F.col("doc_id").cast("long"), tree))


def moves(
    docs: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard]
) -> DataFrame:
    """Return the rows reassigned by a tree change, with their ``old_shard`` and ``new_shard``."""
    key = F.col("doc_id").cast("long")
    old, new = (assign_shard(key, tree)["shard"] for tree in (old_tree, new_tree))
    assigned = with_struct_fields(
        docs, F.struct(old.alias("old_shard"), new.alias("new_shard"))
    )
    return assigned.filter(F.col("old_shard") != F.col("new_shard"))


def with_slots(sharded: DataFrame, num_shards: int) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each ``shard``.

    The order depends only on row values, and duplicate rows get consecutive slots. To avoid
    processing a whole shard in one task, each shard is hashed into buckets (``run``) that are
    numbered independently and then offset. Duplicates are aggregated before the shuffle, so they
    do not cause skew. All columns must be orderable.
    """
    buckets_per_shard = max(_SLOT_BUCKETS // num_shards, 1)
    row_counts = materialize_to_parquet(
        sharded.drop("slot")
        .select("shard", F.struct("*").alias("row"))
        .groupBy("shard", "row")
        .agg(F.count("*").alias("copies"))
        .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(buckets_per_shard)))
    )
    bucket_offsets = (
        row_counts.groupBy("shard", "run")
        .agg(F.sum("copies").alias("copies"))
        .select(
            "shard",
            "run",
            _count_preceding_rows("run", within=["shard"]).alias("run_start"),
        )
    )
    first_slot = F.col("run_start") + _count_preceding_rows(
        "row", within=["shard", "run"]
    )
    numbered = row_counts.join(F.broadcast(bucket_offsets), ["shard", "run"]).select(
        "row", "copies", first_slot.alias("first_slot")
    )
    slot = F.col("first_slot") + F.col("copy")
    return repeat_rows(numbered, "copies", "copy").select("row.*", slot.alias("slot"))


def write_shards(docs: DataFrame, tree: Sequence[Shard], output_path: str) -> None:
    """Write Parquet to a new directory, partitioned by region, rack and shard, in slot order."""
    sort_cols = [*LEVELS, "slot"]
    numbered = with_slots(place(docs, tree), len(tree))
    ordered = numbered.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ordered.write.partitionBy(*LEVELS).parquet(output_path)


def _nodes(leaves: Sequence[Shard], depth: int = 0) -> list[dict]:
    """Group ``leaves`` into the nodes at ``depth``, each with its total weight and children."""
    groups: dict[str, list[Shard]] = {}
    for leaf in leaves:
        groups.setdefault(str(getattr(leaf, LEVELS[depth])), []).append(leaf)
    return [
        {
            "name": name,
            "weight": math.fsum(leaf.weight for leaf in node_leaves),
            "children": (
                _nodes(node_leaves, depth + 1) if depth + 1 < len(LEVELS) else None
            ),
        }
        for name, node_leaves in sorted(groups.items())
    ]


def _descend_tree(key: Column, nodes: Column, path: Sequence[Column] = ()) -> Column:
    if len(path) == len(LEVELS):
        return F.struct(*path).cast("struct<region:string, rack:string, shard:int>")

    def score_node(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, *path, node["name"]), 12)
        return F.log((bits + 0.5) / 2.0**52) / node["weight"]

    best_idx = let(
        F.transform(nodes, score_node),
        lambda scores: F.array_position(scores, F.array_max(scores)),
    )
    best_node = F.element_at(nodes, best_idx.cast("int"))
    return let(
        best_node,
        lambda node: _descend_tree(key, node["children"], [*path, node["name"]]),
    )


def _count_preceding_rows(order_by: str, within: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("copies").over(window) - F.col("copies")
