"""Hash word n-grams (seeds) and find those that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.llm.columns import WHITESPACE_WORD_PATTERN
from leadtrail.llm.ragged import (
    group_into_lists,
    lengths_to_offsets,
    numpy_to_binary,
    to_struct_array,
    concat_ranges,
    binary_to_typed_numpy,
)
from leadtrail.llm.words import TokenizedTexts, combine
from leadtrail.llm.workers import configure_workers
from leadtrail.session import get_shuffle_partitions

_SEEDS_PER_BUCKET = 500_000
_WORDS_PER_SLICE = 500_000
_PACKED_SEEDS_SCHEMA = "pile long, base long, row binary, at binary, span binary, bucket binary, hash binary"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash per whitespace-delimited word, and each text's offset into them."""
    words = TokenizedTexts.of(texts, WHITESPACE_WORD_PATTERN)
    return words.hashes().astype(np.int32), words.offsets


def hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` words."""
    return _rolling_reduce(words, length, combine).astype(np.int64)


def find_repeated_seeds(
    words: DataFrame, seed_words: int, block_size: int
) -> DataFrame:
    """Find all occurrences of every n-gram of ``seed_words`` words that appears more than once.

    ``words`` has one row per text: its id ``doc``, its packed ``words`` and their count ``size``.
    The result has ``doc`` and the fields of :func:`collapse_repeated_seeds`. Most n-grams are
    unique, so seeds are shuffled to their hash buckets as packed arrays, and only the repeated
    ones are expanded into rows.
    """
    spark = words.sparkSession
    configure_workers(spark)
    total_words = words.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        total_words // _SEEDS_PER_BUCKET, 4 * get_shuffle_partitions(spark)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc"].to_numpy()
            sizes = batch["size"].to_numpy()
            boundaries = np.diff(doc_ids >> 15) | np.diff(
                np.cumsum(sizes) // _WORDS_PER_SLICE
            )
            starts = [0, *(np.flatnonzero(boundaries) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield from _pack_seeds(
                    batch[start:end], seed_words, block_size, num_buckets
                )

    packed = words.select("doc", "size", "words").mapInArrow(pack, _PACKED_SEEDS_SCHEMA)
    return packed.groupBy("pile").applyInArrow(
        _find_repeats_in_partition, "doc long, at int, until int, seed long"
    )


def _pack_seeds(
    batch: pa.RecordBatch, seed_words: int, block_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack the collapsed seeds of texts with nearby ids, one row per partition key (``pile``)."""
    doc_ids = batch["doc"].to_numpy()
    sizes = batch["size"].to_numpy()
    counts = (sizes - seed_words + 1).clip(0)
    if not counts.any():
        return
    hashes = hash_ngrams(binary_to_typed_numpy(batch["words"])[0], seed_words)
    seeds = hashes[concat_ranges(lengths_to_offsets(sizes)[:-1], counts)] % (
        num_buckets << 32
    )
    order = _stable_argsort(seeds, num_buckets)
    rows = np.repeat((doc_ids - doc_ids[0]).astype(np.int16), counts)[order]
    seeds = seeds[order]
    pos = concat_ranges(0, counts).astype(np.int32)[order]
    first = np.flatnonzero(
        np.append(1, np.diff(seeds) | np.diff(rows) | np.diff(pos // block_size))
    )
    spans = pos[np.append(first[1:], len(pos)) - 1] - pos[first]
    seeds = seeds[first]
    fields = {"row": rows[first], "at": pos[first], "span": spans}
    fields |= {"bucket": (seeds >> 32).astype(np.int32), "hash": seeds.astype(np.int32)}

    # Two occurrences prove a seed repeats. The rest go to an overflow partition to avoid skew.
    is_overflow = np.zeros(len(seeds), bool)
    is_overflow[2:] = seeds[2:] == seeds[:-2]
    order = np.argsort(is_overflow, kind="stable")
    partition_keys = np.where(is_overflow, ~doc_ids[0], seeds >> 32)[order]
    starts = np.flatnonzero(np.append(1, np.diff(partition_keys)))
    header = {"pile": partition_keys[starts], "base": np.full(len(starts), doc_ids[0])}
    offsets = np.append(starts, len(partition_keys))
    packed = {
        name: numpy_to_binary(values[order], offsets) for name, values in fields.items()
    }
    yield pa.RecordBatch.from_pydict(header | packed)


def _stable_argsort(seeds: np.ndarray, num_buckets: int) -> np.ndarray:
    """Argsort stably by hash and then by bucket, which is much faster in NumPy than one pass."""
    order = np.sort(
        seeds.view(np.uint64) << 32 | np.arange(len(seeds), dtype=np.uint64)
    )
    order = order.astype(np.uint32)
    bucket = (seeds >> 32).astype(np.min_scalar_type(num_buckets))
    return order[np.argsort(bucket[order], kind="stable")]


def _find_repeats_in_partition(packs: pa.Table) -> pa.Table:
    """Return occurrences of repeated seeds. In overflow partitions (negative key), all repeat."""
    partition_keys, bases, rows, *fields = (
        column.combine_chunks() for column in packs.columns
    )
    row, offsets = binary_to_typed_numpy(rows, np.int16)
    pos, span, bucket, hashes = (binary_to_typed_numpy(field)[0] for field in fields)
    order = np.argsort(hashes)
    is_dup = np.diff(hashes[order]) == 0
    dup_idx = order[
        np.append(is_dup, False)
        | np.append(False, is_dup)
        | (partition_keys[0].as_py() < 0)
    ]
    doc_ids = np.repeat(bases.to_numpy(), np.diff(offsets))[dup_idx] + row[dup_idx]
    seeds = bucket[dup_idx].astype(np.int64) << 32 | hashes[dup_idx].view(np.uint32)
    return pa.table(
        {
            "doc": doc_ids,
            "at": pos[dup_idx],
            "until": pos[dup_idx] + span[dup_idx],
            "seed": seeds,
        }
    )


def collapse_repeated_seeds(
    text_ids: np.ndarray,
    pos: np.ndarray,
    seeds: np.ndarray,
    block_size: int,
    num_texts: int,
) -> pa.Array:
    """Deduplicate each text's seeds within blocks of ``block_size`` words.

    Each ``seed`` keeps its first (``at``) and last (``until``) position in the block, so a word
    repeated a thousand times yields a few seeds instead of a thousand.
    """
    keys = combine(combine(text_ids, pos // block_size), seeds)
    _, first, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    pos = pos.astype(np.int32)
    last_pos = np.zeros(len(first), np.int32)
    np.maximum.at(last_pos, group_ids, pos)
    first.sort()
    fields = to_struct_array(
        at=pos[first], until=last_pos[group_ids[first]], seed=seeds[first]
    )
    return group_into_lists(fields, text_ids[first], num_texts)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by merging two sub-windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values
