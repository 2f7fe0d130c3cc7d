"""Byte-level byte-pair encoding (BPE) and decoding using a precomputed rank table.

Both operations run row by row without a shuffle. The vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtrail.llm.columns import with_struct_fields
from leadtrail.llm.pretokenize import piece_offsets
from leadtrail.llm.ragged import (
    lengths_to_offsets,
    numpy_to_binary,
    to_struct_array,
    numpy_to_list_array,
    concat_ranges,
    binary_to_numpy,
)
from leadtrail.llm.workers import map_batches, map_texts

# Exclusive upper bound on token IDs, which limits the broadcast size. Also used as the sentinel
# rank for pairs that cannot be merged.
MAX_TOKENS = 2**21

_PIECE_CACHE_SIZE = 250_000
# Each vectorized pass merges only one pair per piece, so longer pieces are faster with a heap.
_SHORT_PIECE_BYTES = 48


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in ``text``.

    Each row is encoded independently and in full, including duplicates. Null or empty text yields
    no tokens. There are no special tokens: their literals are encoded as ordinary text.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(tokenizer)
    schema = "token_ids array<int>, token_offsets array<int>"
    return with_struct_fields(
        docs, map_texts(spark, lambda t: broadcast.value.encode(t), schema)
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode the token IDs in ``ids`` into a ``decoded`` column.

    The column is binary because a token sequence may end in the middle of a character. Null arrays
    and null IDs decode to empty bytes. An out-of-vocabulary ID raises an error.
    """
    spark = df.sparkSession
    broadcast = spark.sparkContext.broadcast(tokenizer)
    token_ids = F.coalesce(ids, F.array()).cast("array<int>")
    decoded = map_batches(
        spark, lambda batch: broadcast.value.decode(batch), "binary", token_ids
    )
    return df.withColumn("decoded", decoded)


def tokens_between(start: Column | int, end: Column | int) -> Column:
    """Return the IDs of tokens starting in byte range ``[start, end)``, for partial decoding."""
    offsets = F.col("token_offsets")
    return F.filter(
        "token_ids", lambda _, i: (offsets[i] >= start) & (offsets[i] < end)
    )


class Tokenizer:
    """A BPE tokenizer whose token IDs are also merge ranks. Lower-ranked pairs merge first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_TOKENS:
            raise ValueError(
                f"ranks must be distinct and lie from 0 to {MAX_TOKENS - 1}"
            )
        self._ranks = dict(ranks)
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Tokenizer:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the ``token_ids`` and ``token_offsets`` of each text."""
        data, text_offsets = binary_to_numpy(texts)
        boundaries = piece_offsets(data, text_offsets)
        pieces = numpy_to_binary(data, boundaries).dictionary_encode()
        packed, piece_ends = binary_to_numpy(
            self._merged(pieces.dictionary).take(pieces.indices)
        )
        ids = packed.view(np.int32)

        list_offsets = (
            piece_ends[np.searchsorted(boundaries, text_offsets)] // ids.itemsize
        )
        starts = lengths_to_offsets(self._token_sizes.take(ids))[:-1]
        starts -= np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return to_struct_array(
            token_ids=numpy_to_list_array(ids, list_offsets),
            token_offsets=numpy_to_list_array(starts.astype(np.int32), list_offsets),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten()
        tokens = self._tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("the vocabulary lacks one of the ids")
        data, offsets = binary_to_numpy(tokens.fill_null(b""))
        return numpy_to_binary(
            data, offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        )

    def _merged(self, pieces: pa.Array) -> pa.Array:
        """The ids of each distinct piece as raw 32-bit integers, from the cache where possible."""
        if not 0 < len(self._cache) <= len(self._ranks) + _PIECE_CACHE_SIZE:
            # A piece in the vocabulary maps to one token, even if no merge sequence produces it.
            self._cache = dict(self._whole_tokens)
        keys = pieces.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._cache.get, keys))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        short_misses = [i for i in cache_misses if len(keys[i]) <= _SHORT_PIECE_BYTES]
        merged = self._merge_together(
            *binary_to_numpy(pieces.take(pa.array(short_misses, pa.int64())))
        )
        for i, ids in zip(short_misses, merged.to_numpy(zero_copy_only=False)):
            results[i] = self._cache[keys[i]] = ids
        for i in cache_misses:
            results[i] = results[i] or self._merge_long(keys[i]).tobytes()
        return pa.array(results, pa.binary())

    def _merge_together(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply vectorized BPE merges to a batch of pieces.

        Each pass merges the leftmost lowest-ranked pair in every piece, until no merges remain.
        """
        ids = self._byte_ids[data]
        sizes = np.diff(offsets)
        active = np.arange(len(sizes))
        final_ids = np.empty(len(ids), np.int32)
        final_sizes = sizes.copy()
        pairs, pair_ranks = self._pairs
        while len(active):
            bounds = lengths_to_offsets(sizes)
            ranks = pair_ranks[pairs.get_indexer(ids * MAX_TOKENS + np.roll(ids, -1))]
            ranks[bounds[1:] - 1] = MAX_TOKENS
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            can_merge = best_pairs >> 32 < MAX_TOKENS
            keep_mask = np.repeat(can_merge, sizes)

            finished = active[~can_merge]
            final_sizes[finished] = sizes[~can_merge]
            final_ids[concat_ranges(offsets[finished], final_sizes[finished])] = ids[
                ~keep_mask
            ]

            merge_idx = best_pairs[can_merge] & (2**32 - 1)
            ids[merge_idx], keep_mask[merge_idx + 1] = ranks[merge_idx], False
            ids = ids[keep_mask]
            sizes = sizes[can_merge] - 1
            active = active[can_merge]
        return numpy_to_binary(
            final_ids[concat_ranges(offsets[:-1], final_sizes)],
            lengths_to_offsets(final_sizes),
        )

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Apply BPE merges to one piece in ``O(n log n)`` using a heap and a linked list."""
        size = len(piece)
        end_by_start = dict(enumerate(range(1, size + 1)))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            end = end_by_start.get(end_by_start.get(start))
            if end and (rank := self._ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if end_by_start.get(end_by_start.get(start)) == end:
                del end_by_start[end_by_start[start]]
                end_by_start[start], prev_start[end] = end, start
                push_pair(prev_start[start])
                push_pair(start)
        return np.array(
            [self._ranks[piece[start:end]] for start, end in end_by_start.items()],
            np.int32,
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Mergeable ID pairs and their ranks, with a trailing sentinel rank for all other pairs."""
        merges = {
            self._ranks[token[:split]] * MAX_TOKENS + self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), MAX_TOKENS]
        )

    @cached_property
    def _whole_tokens(self) -> dict[bytes, bytes]:
        return {token: np.int32(rank).tobytes() for token, rank in self._ranks.items()}

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)], np.int64)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._tokens).fill_null(0).to_numpy()
