"""Exact Hamming distance search over 64-bit fingerprints using tiled comparisons.

A tile holds a bounded number of distinct fingerprints with the same population count (popcount).
Two tiles are compared exhaustively using XOR and popcount. Fingerprints whose popcounts differ by
more than the radius cannot match, so those tile pairs are never generated.

That alone is still quadratic, so tiles are grouped into buckets of roughly constant size and
compared only within a bucket. Each fingerprint is assigned to one bucket per mask, keyed by its
masked bits. Any two fingerprints within the radius agree under at least one mask, so there are no
false negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.skew import lookup_join
from leadtrail.llm.workers import configure_workers
from leadtrail.session import Scratch

TILE_SIZE = 8192
BUCKET_SIZE = 65_536

_FINGERPRINT_BITS = 64
# Cell ID = bucket * _CELLS_PER_BUCKET + popcount, with headroom for adding the radius.
_CELLS_PER_BUCKET = 256
_MAX_MASKS = 1000
_COMPARISONS_PER_STEP = 2**17


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    scratch: Scratch,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``radius`` bits.

    Each tile pair emits a spanning forest instead of all matching pairs, which preserves the
    connected components.
    """
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie from 0 to {_FINGERPRINT_BITS - 1}")
    configure_workers(fingerprints.sparkSession)
    masks = build_bucket_masks(fingerprints.count() / bucket_size, radius)
    tiles = scratch.store(_build_tiles(fingerprints, masks, tile_size))
    tile_pairs = find_candidate_tile_pairs(tiles, radius)
    for side in ("left", "right"):
        members = tiles.select(
            F.col("tile").alias(f"{side}_tile"), F.col("members").alias(side)
        )
        tile_pairs = tile_pairs.join(members, f"{side}_tile")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                edges = find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch(list(edges), ["a", "b"])

    return tile_pairs.select("left", "right").mapInArrow(
        compare_tiles, "a long, b long"
    )


def build_bucket_masks(num_buckets: float, radius: int) -> list[int]:
    """Build bitmasks that each yield about ``num_buckets`` buckets, if that reduces comparisons.

    The bits are split into ``radius + k`` blocks, so fingerprints within the radius agree on at
    least ``k`` of them. Each combination of ``k`` blocks forms a mask. ``k = 0`` gives one bucket.
    """
    target_bits = math.ceil(math.log2(max(num_buckets, 1)))

    def block_width(k: int) -> int:
        return (
            min(math.ceil(target_bits / k), _FINGERPRINT_BITS // (radius + k))
            if k
            else 0
        )

    candidates = [
        k
        for k in range(_FINGERPRINT_BITS - radius + 1)
        if math.comb(radius + k, k) <= _MAX_MASKS
    ]
    k = min(
        candidates,
        key=lambda k: math.comb(radius + k, k)
        / 2 ** min(k * block_width(k), target_bits),
    )
    blocks = [
        (2 ** block_width(k) - 1) << (block * block_width(k))
        for block in range(radius + k)
    ]
    return [sum(combination) for combination in itertools.combinations(blocks, k)]


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each pair of tiles in the same bucket whose popcounts differ by at most ``radius``."""
    neighbor_cells = F.explode(F.sequence("cell", F.col("cell") + radius))
    left = tiles.select(
        F.col("cell").alias("own"), F.col("tile").alias("left_tile"), neighbor_cells
    )
    right = tiles.select(F.col("cell").alias("col"), F.col("tile").alias("right_tile"))
    is_canonical_order = (F.col("own") < F.col("col")) | (
        F.col("left_tile") <= F.col("right_tile")
    )
    return (
        left.join(right, "col")
        .filter(is_canonical_order)
        .select("left_tile", "right_tile")
    )


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles and link each fingerprint to the minimum of its connected component."""
    values, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_nodes = nodes[: len(left)]
    right_nodes = nodes[len(left) :]
    roots = np.arange(len(values))
    is_same_tile = np.array_equal(left, right)
    rows = left.view(np.uint64)
    columns = right.view(np.uint64)
    chunk_size = max(_COMPARISONS_PER_STEP // len(right), 1)
    for start in range(0, len(left), chunk_size):
        col_offset = start if is_same_tile else 0
        distances = np.bitwise_count(
            rows[start : start + chunk_size, None] ^ columns[col_offset:]
        )
        row, column = np.divmod(np.flatnonzero(distances <= radius), distances.shape[1])
        _union_sets(roots, left_nodes[start + row], right_nodes[col_offset + column])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return values[non_roots], values[roots[non_roots]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. Paths are fully compressed on entry and exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Return one row per ``tile`` with its ``cell`` and ``members``, splitting oversized cells."""
    fingerprint = F.col("fingerprint")
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = [
        F.shiftrightunsigned(
            F.xxhash64(F.lit(mask_idx), fingerprint.bitwiseAND(F.lit(mask))), 10
        )
        for mask_idx, mask in enumerate(signed_masks)
    ]
    cells = F.array(
        *[bucket * _CELLS_PER_BUCKET + F.bit_count(fingerprint) for bucket in buckets]
    )
    bucketed_df = fingerprints.select(F.explode(cells).alias("cell"), fingerprint)
    tile_counts = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tile_id = F.xxhash64("cell", F.pmod(F.xxhash64(fingerprint), F.col("tiles")))
    return (
        lookup_join(bucketed_df, tile_counts, on=["cell"])
        .groupBy("cell", tile_id.alias("tile"))
        .agg(F.collect_list(fingerprint).alias("members"))
    )
