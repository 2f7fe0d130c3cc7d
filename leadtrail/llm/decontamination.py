"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into bounded-size shards and builds a word-level suffix array per
shard. Every suffix of every benchmark item is then binary-searched in each shard to find its
longest exact match and all occurrences of that match.

The benchmark is broadcast in bounded-size blocks, and the corpus is scanned once per block. A
single block requires no shuffle. Matches from additional blocks are merged first and joined once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.skew import lookup_join
from leadtrail.llm.columns import ALNUM_WORD_PATTERN, text_or_empty
from leadtrail.llm.ragged import (
    group_into_lists,
    segment_ids,
    numpy_to_binary,
    to_struct_array,
    concat_ranges,
)
from leadtrail.llm.suffix_array import SENTINEL, SuffixArray
from leadtrail.llm.words import TokenizedTexts
from leadtrail.llm.workers import map_texts
from leadtrail.session import Scratch, materialize_to_parquet

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 * 2**20
SHARD_BYTES = 4 * 2**20

_MATCHES_SCHEMA = """
    n_words long, hit_words array<int>, item_ids array<string>,
    longest_match struct<words:int, start:int, item_id:string, item_start:int>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits. ASCII letters are lowercased, and non-ASCII characters
    count as letters. A window is ``window_words`` consecutive words of a benchmark item, or the
    whole item if it is shorter. Adds these columns:

    - ``n_words``: the document's word count.
    - ``hit_words``, ``n_hit``: the zero-based positions and count of words in a matched window.
    - ``item_ids``: the distinct IDs of items with a matched window, sorted as strings.
    - ``longest_match``: the first longest exact match with an item, even if shorter than a window,
      as ``words``, ``start``, ``item_id`` and ``item_start``. Null if there is no match.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` of the words.

    Each row is evaluated independently and in full. Null or empty text has no words in either
    table. Benchmark items are deduplicated. Items with a null ID produce hits but are not listed.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = (
        _BenchmarkIndex.of(items, window_words)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    searches = (
        _search_block(docs.sparkSession, block, shard_bytes) for block in blocks
    )
    join_key = F.sha2(text_or_empty(), 256).alias("key")
    keyed_df = docs.select(F.struct("*").alias("row"), "text", join_key)
    first_search = next(searches)
    other_matches = _materialize_matches(keyed_df, searches)
    if other_matches is None:
        matches = keyed_df.select("row", F.explode(F.array(first_search)).alias("all"))
    else:
        joined_df = lookup_join(keyed_df, other_matches, on=["key"]).withColumn(
            "new", F.explode(F.array(first_search))
        )
        matches = joined_df.select("row", _merge_matches())

    n_hit = F.size("all.hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= min_hit_percent * F.col("all.n_words")
    )
    result_cols = ["all.*", n_hit.alias("n_hit"), is_contaminated.alias("contaminated")]
    input_cols = docs.drop(*matches.select(*result_cols).columns).columns
    return matches.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    wrapped_df = docs.select("text", F.struct("*").alias("original"))
    annotated_df = find_contamination(
        wrapped_df, benchmark, window_words, min_hit_percent
    )
    return annotated_df.filter(~F.col("contaminated")).select("original.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in hash-partitioned blocks.

    The block count grows until each block, excluding its largest item, fits in ``block_bytes``.
    """
    item_id = F.col("item_id").cast("string")
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_blocks = 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_sizes = dict(
            items.groupBy(block).agg(F.sum(size) - F.max(size)).collect()
        ) or {0: 0}
        if max(block_sizes.values()) <= block_bytes:
            break
        num_blocks = math.ceil(
            1.25 * num_blocks * max(block_sizes.values()) / block_bytes
        )
    for block_id in block_sizes:
        table = items.filter(block == block_id).toArrow()
        yield table.sort_by([("item_id", "ascending"), ("text", "ascending")])


def _materialize_matches(df: DataFrame, searches: Iterable[Column]) -> DataFrame | None:
    """Run the searches and materialize their merged matches as ``all``, one row per text ``key``.

    Each search scans the texts once. Returns ``None`` if there are no searches.
    """
    with Scratch() as scratch:
        merged_df = None
        for search in searches:
            new_df = scratch.store(
                df.select("key", search.alias("new")).dropDuplicates(["key"])
            )
            if merged_df is None:
                merged_df = new_df.toDF("key", "all")
            else:
                merged_df = merged_df.join(new_df, "key").select(
                    "key", _merge_matches()
                )
        return None if merged_df is None else materialize_to_parquet(merged_df)


def _search_block(
    spark: SparkSession, block: _BenchmarkIndex, shard_bytes: int
) -> Column:
    broadcast = spark.sparkContext.broadcast(block)
    return map_texts(
        spark, lambda shard: broadcast.value.search(shard), _MATCHES_SCHEMA, shard_bytes
    )


def _merge_matches() -> Column:
    """Merge the matches in the ``new`` column into those accumulated in ``all``."""
    old, new = F.col("all"), F.col("new")

    def union_field(field: str) -> Column:
        return F.sort_array(F.array_union(old[field], new[field])).alias(field)

    def with_sort_key(match: Column) -> Column:
        sort_key = F.array(
            -match["words"], match["start"], F.isnull(match["item_id"]).cast("int")
        )
        return F.when(
            match.isNotNull(), F.struct(sort_key.alias("order"), match.alias("match"))
        )

    longest = F.least(
        with_sort_key(old["longest_match"]), with_sort_key(new["longest_match"])
    )["match"]
    fields = (
        union_field("hit_words"),
        union_field("item_ids"),
        longest.alias("longest_match"),
    )
    return F.struct(old["n_words"].alias("n_words"), *fields).alias("all")


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts concatenated into one sequence of word IDs, with a sentinel after each text."""

    symbols: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, word_ids: np.ndarray, word_offsets: np.ndarray) -> _EncodedTexts:
        offsets = word_offsets + np.arange(len(word_offsets))
        return cls(
            np.insert(word_ids, word_offsets[1:], SENTINEL),
            offsets,
            segment_ids(offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def within(self, positions: np.ndarray) -> np.ndarray:
        """Convert global positions to offsets within their own text."""
        return (positions - self.offsets[self.owner[positions]]).astype(np.int32)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark items encoded for search. ``window`` holds the window length at each position."""

    item_ids: pa.DictionaryArray
    vocabulary: pa.Array
    items: _EncodedTexts
    window: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window_words: int) -> _BenchmarkIndex:
        words = TokenizedTexts.of(
            pa.array(table["text"].to_pylist(), pa.string()), ALNUM_WORD_PATTERN
        )
        encoded = numpy_to_binary(*words.joined()).dictionary_encode()
        items = _EncodedTexts.of(encoded.indices.to_numpy(), words.offsets)
        ids = pa.array(table["item_id"].to_pylist(), pa.string()).dictionary_encode()
        window = np.minimum(items.sizes, window_words).astype(np.int32)[items.owner]
        return cls(ids, encoded.dictionary, items, window)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text in a shard."""
        words = TokenizedTexts.of(texts, ALNUM_WORD_PATTERN)
        # An out-of-vocabulary word terminates any match, just like the end of a text.
        word_ids = pc.index_in(
            numpy_to_binary(*words.joined()), self.vocabulary
        ).fill_null(SENTINEL)
        shard = _EncodedTexts.of(word_ids.to_numpy(), words.offsets)
        index = SuffixArray(shard.symbols)

        hit_mask = np.zeros(len(shard.symbols), bool)
        lengths, sources = np.zeros((2, len(shard.symbols)), np.int32)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for depth, suffixes, low, high in self._matches(index):
            starts, first = np.unique(low, return_index=True)
            counts = high[first] - starts
            positions = index.order[concat_ranges(starts, counts)]
            lengths[positions], sources[positions] = depth, np.repeat(
                suffixes[first], counts
            )
            if (is_window := self.window[suffixes] == depth).any():
                phrases = np.repeat(starts, counts)
                is_hit = np.isin(phrases, low[is_window])
                for offset in range(depth):
                    hit_mask[positions[is_hit] + offset] = True
                phrase_texts = np.column_stack(
                    [phrases[is_hit], shard.owner[positions[is_hit]]]
                )
                phrase_items = np.column_stack(
                    [low[is_window], self.items.owner[suffixes[is_window]]]
                )
                text_item_pairs.append(_join_on_phrase(phrase_texts, phrase_items))

        hits = np.flatnonzero(hit_mask)
        return to_struct_array(
            n_words=shard.sizes,
            hit_words=group_into_lists(
                shard.within(hits), shard.owner[hits], len(texts)
            ),
            item_ids=self._id_lists(np.concatenate(text_item_pairs), len(texts)),
            longest_match=self._longest(shard, lengths, sources),
        )

    def _matches(
        self, index: SuffixArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length with the matching item suffixes and their ranges in ``index``."""
        symbols = self.items.symbols
        suffixes = np.flatnonzero(symbols != SENTINEL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(index.order))
        depth = 0
        while len(suffixes):
            prev_counts = high - low
            low, high = index.narrow(low, high, depth, symbols[suffixes + depth])
            depth, matched = depth + 1, low < high
            yield depth, suffixes[matched], low[matched], high[matched]
            # If every occurrence also extends one word to the left, the longer suffix reports it.
            subsumed = (np.diff(suffixes, prepend=-2) == 1) & (
                np.roll(high - low, 1) == prev_counts
            )
            active = matched & (symbols[suffixes + depth] != SENTINEL)
            active &= ~(subsumed & (depth >= self.window[suffixes]))
            suffixes = suffixes[active]
            low = low[active]
            high = high[active]

    def _id_lists(self, text_item_pairs: np.ndarray, num_texts: int) -> pa.Array:
        id_codes = self.item_ids.indices.fill_null(-1).to_numpy()[text_item_pairs[:, 1]]
        non_null_pairs = np.column_stack([text_item_pairs[:, 0], id_codes])[
            id_codes >= 0
        ]
        text_idx, id_idx = np.unique(non_null_pairs, axis=0).T
        return group_into_lists(
            self.item_ids.dictionary.take(id_idx), text_idx, num_texts
        )

    def _longest(
        self, shard: _EncodedTexts, lengths: np.ndarray, sources: np.ndarray
    ) -> pa.Array:
        max_lengths = np.maximum.reduceat(lengths, shard.offsets[:-1])
        candidates = np.flatnonzero(
            (lengths == max_lengths[shard.owner]) & (lengths > 0)
        )
        text_idx, first = np.unique(shard.owner[candidates], return_index=True)
        positions = candidates[first]
        matches = to_struct_array(
            words=max_lengths[text_idx],
            start=shard.within(positions),
            item_id=self.item_ids.take(
                self.items.owner[sources[positions]]
            ).dictionary_decode(),
            item_start=self.items.within(sources[positions]),
        )
        return matches.take(
            pa.array(np.cumsum(max_lengths > 0) - 1, mask=max_lengths == 0)
        )


def _join_on_phrase(phrase_texts: np.ndarray, phrase_items: np.ndarray) -> np.ndarray:
    """Join (phrase, text) and (phrase, item) rows on phrase, returning (text, item) rows."""
    phrase, text = np.unique(phrase_texts, axis=0).T
    item_phrase, item = np.unique(phrase_items, axis=0).T
    starts = np.searchsorted(item_phrase, phrase)
    counts = np.searchsorted(item_phrase, phrase, side="right") - starts
    return np.column_stack(
        [np.repeat(text, counts), item[concat_ranges(starts, counts)]]
    )
