"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadtrail.functions.graph import connected_components
from leadtrail.functions.skew import lookup_join
from leadtrail.llm.columns import WHITESPACE_WORD_PATTERN
from leadtrail.llm.hamming import BUCKET_SIZE, TILE_SIZE, find_near_duplicate_edges
from leadtrail.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges
from leadtrail.llm.words import TokenizedTexts
from leadtrail.llm.workers import map_texts
from leadtrail.session import Scratch, materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed long.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 of more than half the shingles, counting duplicates. A text with too few words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are
    null. Sharing an id does not connect two rows.
    """
    simhash = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    return find_connected_components(
        materialize_to_parquet(docs.select("doc_id", simhash)), max_distance
    )


def find_connected_components(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Like :func:`find_near_duplicates`, for a stored table of ``doc_id`` and ``fingerprint``.

    ``tile_size`` and ``bucket_size`` control how the work is split and do not affect the result.
    """
    representatives = _find_component_representatives(
        fingerprints, F.col("doc_id"), max_distance, tile_size, bucket_size
    )
    joined = lookup_join(
        fingerprints.select("doc_id", "fingerprint"),
        representatives,
        on=["fingerprint"],
    )
    return joined.select("doc_id", "fingerprint", F.col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, unchanged.

    Null ids sort last. Ties are broken by row hash, and identical rows are deduplicated.
    Null and empty texts form one component, like any other duplicates.
    """
    row = F.struct("*")
    row_key = F.concat_ws(":", "doc_id", F.xxhash64(F.to_json(row)))
    simhash = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    with Scratch() as scratch:
        fingerprints = scratch.store(
            docs.select("doc_id", row_key.alias("key"), simhash)
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
        representatives = _find_component_representatives(
            fingerprints, sort_key, max_distance, TILE_SIZE, BUCKET_SIZE
        )
    keys_to_keep = representatives.filter(F.col("own") == F.col("leader")).select(
        "leader.key"
    )

    # Spark also keeps one row per key before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(row_key.alias("key"), row.alias("row")).withColumn(
        "copy", row_number
    )
    return rows.filter(F.col("copy") == 1).join(keys_to_keep, "key").select("row.*")


def _find_component_representatives(
    fingerprints: DataFrame,
    sort_key: Column,
    max_distance: int,
    tile_size: int,
    bucket_size: int,
) -> DataFrame:
    """Return the minimum ``sort_key`` per fingerprint (``own``) and its component (``leader``)."""
    with Scratch() as scratch:
        distinct = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
        )
        edges = find_near_duplicate_edges(
            distinct, max_distance, scratch, tile_size, bucket_size
        )
        components = connected_components(edges, "a", "b").withColumnRenamed(
            "node", "fingerprint"
        )
        members = scratch.store(distinct.join(components, "fingerprint"))
        representatives = members.groupBy("component").agg(F.min("own").alias("leader"))
        assignments = lookup_join(
            members.drop("own"), representatives, on=["component"]
        )
        return materialize_to_parquet(
            distinct.join(assignments, "fingerprint", "left").select(
                "fingerprint", "own", F.coalesce("leader", "own").alias("leader")
            )
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, WHITESPACE_WORD_PATTERN)
    data, word_offsets = words.joined()
    sizes = np.diff(words.offsets)
    counts = np.maximum(sizes - shingle_words + 1, np.minimum(sizes, 1))
    start_idx = concat_ranges(words.offsets[:-1], counts)
    end_idx = (
        start_idx
        + np.minimum(sizes, shingle_words)[segment_ids(lengths_to_offsets(counts))]
    )

    content = data.tobytes()
    spans = zip(word_offsets[start_idx].tolist(), (word_offsets[end_idx] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(content[a:b], HASH_SEED) for a, b in spans], np.uint64
    )

    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        result[non_empty] |= (2 * votes > counts[non_empty]).astype(np.uint64) << bit
    return pa.array(result.view(np.int64))
