"""Detect and remove exact and near-duplicate passages across documents.

1. *Seed.* Every short word n-gram in every distinct text is a seed.
2. *Join.* Each seed is joined to its first occurrence in the corpus. The number of matches is
   therefore linear, not quadratic, in the number of copies, and no frequent seed is dropped.
3. *Chain.* A document's matches with one source are chained in order, with gap costs.
4. *Align.* The words around each chain are aligned to get exact boundaries and the identity.

The seeds of a passage may all first occur in unrelated contexts, for example when it consists of
stock phrases. Uncovered ranges that contain no new seed therefore go through a second pass, with
n-grams of ``min_words`` words as seeds. After that, no such n-gram remains intact in two
documents.

Finally, each seed that is still uncovered is joined to all its earlier occurrences, which finds
near-duplicate passages of that kind. A frequent seed is paired with a distant second seed to form
a composite join key. Every passage contains a rare seed or such a pair, while a common line alone
produces no matches. A text does not query seeds that first occur in it, and its positions for one
pair are shuffled as a single row.

A pair can be frequent too, for example when many pages share a header and footer. Texts containing
it then become candidates only if they also share a probe, one of the rarest words around it. There
are more probes than allowed edits, so no passage is missed. Texts that share a probe are still
compared pairwise. The lookup is skipped where a text has enough words that no earlier text with
the pair contains.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadtrail.functions.frames import alias_columns
from leadtrail.functions.skew import HotKeys, lookup_join
from leadtrail.llm.chaining import align_chain, find_collinear_chains
from leadtrail.llm.columns import WHITESPACE_WORD_PATTERN, text_or_empty
from leadtrail.llm.probes import pieces_near, pieces_to_rank, rarest_probes
from leadtrail.llm.ragged import (
    group_into_lists,
    lengths_to_offsets,
    segment_ids,
    numpy_to_binary,
    numpy_to_list_array,
    concat_ranges,
    list_array_to_numpy,
    binary_to_typed_numpy,
)
from leadtrail.llm.seeds import (
    collapse_repeated_seeds,
    find_repeated_seeds,
    hash_ngrams,
    hash_words,
)
from leadtrail.llm.words import TokenizedTexts
from leadtrail.llm.workers import map_batches, map_groups, map_texts
from leadtrail.session import Scratch, materialize_to_parquet

# Above this count, a seed is joined as part of a pair, and a pair is joined through probes.
_MAX_RARE_OCCURRENCES = 16
# Batch size for prefiltering chains, small enough to keep their n-grams in the CPU cache.
_SCREENED_CHAINS = 64
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_SEEDS_SCHEMA = "array<struct<at:int, until:int, seed:long>>"
_PAIRS_SCHEMA = "array<struct<seed:long, second:long, xs:array<int>>>"
_PIECES_SCHEMA = "piece array<long>, slot array<int>"
_SLOTTED_PIECES_SCHEMA = "array<struct<piece:long, slots:array<int>>>"
_CHAINS_SCHEMA = "doc long, source long, xs array<int>, ys array<int>"
_CHAINED_DOCS_SCHEMA = """
    doc long, at array<int>, until array<int>, seed array<long>, count array<long>,
    chains array<struct<source:long, xs:array<int>, ys:array<int>>>, known array<array<int>>
"""
_ALIGNMENTS_SCHEMA = """
    array<struct<start:int, end:int, source_start:int, source_end:int, edits:int, identity:double>>
"""


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and seed length for duplicate passage detection.

    Every n-gram of ``seed_words`` words is a seed. Short seeds find more heavily edited passages.
    Seeds longer than ``1 / (1 - min_identity)`` words are slow, as each match must be aligned.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("a shortest passage must hold a whole seed")

    @property
    def min_spread(self) -> int:
        """Minimum distance between the first and last seed of a passage, edited or not.

        An alignment extends past an edit only if enough matching words follow to offset its
        penalty. If those words make up a full seed, every alignment begins and ends with one.
        """
        ends_in_seeds = self.seed_words * (1 - self.min_identity) <= 1 + 1e-9
        return self.min_words - self.seed_words if ends_in_seeds else 0

    @property
    def max_step(self) -> int:
        """Maximum distance between consecutive seeds of a passage, given the allowed edits."""
        return (round(self.min_words * (1 - self.min_identity)) + 1) * self.seed_words

    @property
    def reach(self) -> int:
        """Maximum gap within a chain, and how far the alignment extends beyond its ends."""
        return 2 * self.min_words

    @property
    def window_edits(self) -> dict[int, int]:
        """Edit limit by window length. Every passage has one such window touching an anchor.

        An extension or a gap between anchors that has ``min_words`` words starts with such a
        window. Otherwise all windows touch an anchor, and at least one has an edit rate no higher
        than that of the whole passage.
        """
        # Identity is measured on the longer side, which may be the source.
        edit_rate = (1 - self.min_identity) / max(self.min_identity, 0.5)
        edit_budget = round(self.min_words * (1 - self.min_identity))
        lengths = range(self.reach, self.min_words - 1, -1)
        min_lengths = {
            max(int(length * edit_rate + 1e-9), edit_budget): length
            for length in lengths
        }
        return {length: edits for edits, length in min_lengths.items()}


def find_passages(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Return one row per passage that also occurs in an earlier document, its source.

    The columns are ``doc_id``, ``source_doc_id``, the word ranges ``start`` to ``end`` and
    ``source_start`` to ``source_end``, their ``edits`` and ``identity``, and ``text_hash``.
    Words are split on ASCII whitespace, with A to Z lowercased. Passages may overlap.

    Documents are ordered by id, nulls first. Different texts with the same id are separate
    documents, identified and ordered by ``text_hash``. Duplicate rows count as one document.
    Null and short texts have no passages, and repeats within one text are not reported.
    """
    texts = docs.select(_doc_struct().alias("label"), "text")
    with Scratch() as scratch:
        words = scratch.store(_tokenize_distinct_texts(texts, matching))
        seeds = scratch.store(
            find_repeated_seeds(words, matching.seed_words, matching.min_words)
        )
        first_occurrences = scratch.store(_find_first_occurrences(seeds))
        chained = scratch.store(
            _chain_to_first_occurrences(
                seeds, first_occurrences, matching, matching.min_spread
            )
        )
        scratch.release(first_occurrences)
        alignments = scratch.store(_align(_explode_chains(chained), words, matching))

        long_seeds = scratch.store(
            _find_remaining_seeds(chained, words, alignments, matching)
        )
        exact_chains = _chain_to_first_occurrences(
            long_seeds, scratch.store(_find_first_occurrences(long_seeds)), matching, 0
        )
        exact_chains = scratch.store(_explode_chains(exact_chains))
        alignments = alignments.unionByName(
            scratch.store(_align(exact_chains, words, matching))
        )

        remaining_chains = scratch.store(
            _chain_to_all_sources(chained, seeds, alignments, words, matching, scratch)
        )
        alignments = alignments.unionByName(
            _earliest(scratch.store(_align(remaining_chains, words, matching)))
        )
        passages = materialize_to_parquet(
            _restore_doc_labels(alignments, words).unionByName(
                _find_exact_duplicates(texts, words)
            )
        )
    return passages.select(
        F.col("doc.id").alias("doc_id"),
        F.col("source.id").alias("source_doc_id"),
        *passages.drop("doc", "source").columns,
        F.col("doc.version").alias("text_hash"),
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the ``passages`` returned by :func:`find_passages` from ``text``. No row is dropped.

    Each word is removed with its trailing whitespace. Texts without passages, including null
    texts, are unchanged.
    """
    doc = F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("version"))
    cuts = passages.groupBy(_doc_join_key(doc)).agg(_collect_cut_ranges())
    keyed_docs = docs.select(
        _doc_join_key(_doc_struct()),
        F.struct("*").alias("row"),
        text_or_empty().alias("text"),
    )
    deduplicated_text = _map_rows(docs, _remove_word_ranges, "string", "text", "cuts")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    return lookup_join(keyed_docs, cuts, "left", on=["name"]).select(
        *[
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _doc_struct() -> Column:
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), text_hash.alias("version")
    )


def _collect_cut_ranges() -> Column:
    return F.collect_list(F.array("start", "end")).alias("cuts")


def _doc_join_key(doc: Column) -> Column:
    """Build a string join key from a document's id and version."""
    return F.concat_ws(":", doc["id"], doc["version"]).alias("name")


def _map_rows(
    df: DataFrame, function: Callable, result_type: str, *columns: str
) -> Column:
    """Compute a column by calling ``function`` with each row's ``columns`` as Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *map(_to_python_values, batch.flatten()))), arrow_type
        )

    return map_batches(df.sparkSession, apply, result_type, F.struct(*columns))


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return _iter_sequences(*list_array_to_numpy(column))
    return (value.as_py() for value in column)


def _iter_sequences(values: np.ndarray, offsets: np.ndarray) -> Iterable[list[int]]:
    return (
        values[start:end].tolist()
        for start, end in itertools.pairwise(offsets.tolist())
    )


def _tokenize_distinct_texts(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each distinct text's first ``label``, hashed ``words`` and ``doc`` id in label order.

    Words are packed as binary, four bytes each, because Spark copies binary values in bulk but
    arrays element by element.
    """
    words = map_texts(
        texts.sparkSession, lambda x: numpy_to_binary(*hash_words(x)), "binary"
    )
    return (
        texts.groupBy("label.version")
        .agg(F.min("label").alias("label"), F.first("text").alias("text"))
        .orderBy("label")
        .withColumn("doc", F.monotonically_increasing_id())
        .select("doc", "label", F.explode(F.array(words)).alias("words"))
        .withColumn("size", (F.octet_length("words") / 4).cast("int"))
        .where(F.col("size") >= matching.min_words)
    )


def _find_exact_duplicates(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return each exact duplicate as one full-text passage whose source is the first copy."""
    labels = texts.select(F.col("label").alias("doc"), "label.version")
    originals = words.select(F.col("label").alias("source"), "label.version", "size")
    zero, size = F.lit(0), F.col("size")
    full_range = {"start": zero, "end": size, "source_start": zero, "source_end": size}
    return (
        lookup_join(labels, originals, on=["version"])
        .where(F.col("doc") != F.col("source"))
        .select(
            "doc",
            "source",
            *alias_columns(full_range | {"edits": zero, "identity": F.lit(1.0)}),
        )
        .distinct()
    )


def _restore_doc_labels(alignments: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the surrogate ids in ``doc`` and ``source`` with their document labels."""
    for side in ("source", "doc"):
        labels = words.select(F.col("doc").alias(side), "label")
        alignments = (
            lookup_join(alignments, labels, on=[side])
            .drop(side)
            .withColumnRenamed("label", side)
        )
    return alignments


def _find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence and ``count`` of each repeated ``seed``.

    ``folded`` is true if any of its rows represents several collapsed occurrences.
    """
    return (
        seeds.groupBy("seed")
        .agg(
            F.min(F.struct("doc", "at")).alias("first"),
            F.bool_or(F.col("until") > F.col("at")).alias("folded"),
            F.count("*").alias("count"),
        )
        .where(F.col("count") > 1)
    )


def _chain_to_first_occurrences(
    seeds: DataFrame,
    first_occurrences: DataFrame,
    matching: MatchConfig,
    min_spread: int,
) -> DataFrame:
    """Join seeds to their first occurrences and chain the matches.

    Returns one row per ``doc`` with its long ``known`` seed ranges, the seeds it shares with
    earlier texts, and its ``chains``.
    """
    # Nearly all spans are zero, so they take less shuffle space than end positions would.
    spans = seeds.select(
        "doc", "at", (F.col("until") - F.col("at")).alias("span"), "seed"
    )
    # A collapsed seed may lack the anchor aligned with its first occurrence, so keep that as known.
    # Each position has at most one anchor, so a document's anchor count is bounded by its length.
    anchors = (
        lookup_join(spans, first_occurrences, on=["seed"])
        .where(F.col("folded") | (F.struct("doc", "at") != F.col("first")))
        .select("doc", "at", "span", "seed", "count", "first.*")
        .toDF("doc", "at", "span", "seed", "count", "source", "y")
        .repartition("doc")
        .selectExpr("doc", "at", "at + span AS until", "seed", "count", "source", "y")
    )
    chain_ranges = partial(
        _chain_known_ranges, matching=matching, min_spread=min_spread
    )
    return map_groups(anchors, ["doc"], chain_ranges, _CHAINED_DOCS_SCHEMA)


def _chain_known_ranges(
    anchors: pa.RecordBatch, matching: MatchConfig, min_spread: int
) -> pa.RecordBatch:
    """Chain the seed ranges that are long and dense enough for a passage, across all sources."""
    # Offset each document so that all positions lie on one axis, with documents far apart.
    doc_offsets = np.cumsum(np.diff(anchors["doc"].to_numpy(), prepend=-1) != 0) << 32
    anchors = anchors.take(np.argsort(doc_offsets + anchors["at"].to_numpy()))
    docs, xs, untils, _, _, sources, ys = (
        column.to_numpy() for column in anchors.columns
    )
    ends = np.maximum.accumulate(doc_offsets + untils + 1)
    first_idx = np.flatnonzero(
        np.append(True, (doc_offsets + xs)[1:] - ends[:-1] >= matching.max_step)
    )
    sizes = np.diff(first_idx, append=len(xs))
    bounds = np.array(
        [xs[first_idx], (ends - doc_offsets)[first_idx + sizes - 1]], np.int32
    ).T
    is_long = bounds[:, 1] - bounds[:, 0] > min_spread
    known = numpy_to_list_array(
        bounds[is_long].ravel(), 2 * np.arange(is_long.sum() + 1)
    )
    is_shared = np.repeat(is_long, sizes) & (sources != docs)
    chains = _build_chains(np.array([docs, sources, xs, ys])[:, is_shared], matching)
    output_docs = np.unique(docs[first_idx[is_long]])

    def group_by_doc(values: pa.Array, doc_ids: np.ndarray) -> pa.Array:
        return group_into_lists(
            values, np.searchsorted(output_docs, doc_ids), len(output_docs)
        )

    fields = "at", "until", "seed", "count"
    return pa.RecordBatch.from_pydict(
        {
            "doc": output_docs,
            **{
                name: group_by_doc(anchors[name].filter(is_shared), docs[is_shared])
                for name in fields
            },
            "chains": group_by_doc(
                chains.select([1, 2, 3]).to_struct_array(), chains["doc"].to_numpy()
            ),
            "known": group_by_doc(known, docs[first_idx[is_long]]),
        }
    )


def _explode_chains(chained: DataFrame) -> DataFrame:
    return chained.select("doc", F.inline("chains"))


def _chain_to_all_sources(
    chained: DataFrame,
    seeds: DataFrame,
    alignments: DataFrame,
    words: DataFrame,
    matching: MatchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Chain each document's uncovered seeds to every earlier candidate source.

    Each step is materialized before the next, and ``chained`` and ``seeds`` are released, to save
    disk space.
    """
    docs = chained.where(F.size("at") > 0).join(
        alignments.groupBy("doc").agg(_collect_cut_ranges()), "doc", "left"
    )
    extract_keys = partial(_extract_uncovered_keys, matching=matching)
    keys_schema = f"rare array<struct<seed:long, x:int>>, pairs {_PAIRS_SCHEMA}"
    keys = _map_rows(
        docs, extract_keys, keys_schema, "at", "until", "seed", "count", "known", "cuts"
    )
    query_keys = scratch.store(docs.select("doc", F.inline(F.array(keys))))
    rare_seeds, pairs = (
        query_keys.select("doc", F.inline(name)) for name in ("rare", "pairs")
    )
    scratch.release(chained)

    paired_seeds = query_keys.select(
        F.explode(F.array_union("pairs.seed", "pairs.second")), F.lit(True)
    )
    query_seeds = (
        rare_seeds.select("seed", F.lit(False).alias("paired"))
        .union(paired_seeds)
        .distinct()
    )
    occurrences = scratch.store(lookup_join(seeds, query_seeds, on=["seed"]))
    scratch.release(seeds)

    is_earlier = F.col("source") < F.col("doc")
    rare_occurrences = (
        occurrences.where("NOT paired")
        .select("doc", "seed", "at")
        .toDF("source", "seed", "y")
    )
    seed_matches = rare_seeds.join(rare_occurrences, "seed").where(is_earlier)
    seeds_by_doc = (
        occurrences.where("paired")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "until", "seed"))).alias("held")
        )
        .select("doc", "held.at", "held.until", "held.seed")
    )
    doc_pairs = _map_rows(
        seeds_by_doc,
        partial(_pairs, matching=matching),
        _PAIRS_SCHEMA,
        "at",
        "until",
        "seed",
    )
    pair_occurrences = seeds_by_doc.select("doc", F.inline(doc_pairs)).toDF(
        "source", "seed", "second", "ys"
    )
    query_pairs, source_pairs = _assign_pair_families(
        pairs, pair_occurrences, matching, scratch
    )
    is_rare = F.col("family").isNull()
    doc_columns = ("doc", "source")
    pair_matches = (
        query_pairs.where(is_rare)
        .join(source_pairs.where(is_rare), "pair")
        .where(is_earlier)
    )
    matches = seed_matches.select(
        *doc_columns, F.array("x").alias("xs"), F.array("y").alias("ys")
    )
    matches = scratch.store(
        matches.unionByName(pair_matches.select(*matches.columns).distinct())
    )
    scratch.release(query_keys, occurrences)

    queries, sources = (
        scratch.store(_group_pairs_by_doc(side.where(~is_rare)))
        for side in (query_pairs, source_pairs)
    )
    scratch.release(query_pairs, source_pairs)
    # Texts that already match also get their frequent pairs' anchors, so their chains are complete.
    matched_candidates = matches.select(*doc_columns).join(queries, "doc", "semi")
    probe_candidates = _probed_partners(queries, sources, words, matching, scratch)
    candidates = scratch.store(matched_candidates.union(probe_candidates).distinct())
    matches = matches.unionByName(
        _find_shared_pairs(candidates, queries, sources)
    ).repartition(*doc_columns)
    return map_groups(
        matches,
        doc_columns,
        partial(_chain_match_positions, matching=matching),
        _CHAINS_SCHEMA,
    )


def _assign_pair_families(
    query_pairs: DataFrame,
    source_pairs: DataFrame,
    matching: MatchConfig,
    scratch: Scratch,
) -> list[DataFrame]:
    """Key both DataFrames by a ``pair`` hash and assign a ``family`` to frequent pairs.

    Two common lines produce dozens of pairs. Pairs that first occur in the same block of a text
    form a family, which is probed only once.
    """
    pair_key = F.xxhash64("seed", "second")
    query_pairs, source_pairs = (
        side.withColumn("pair", pair_key).drop("seed", "second")
        for side in (query_pairs, source_pairs)
    )
    source_pairs = scratch.store(source_pairs)
    block_key = F.xxhash64("source", F.floor(F.array_min("ys") / matching.reach))
    families = scratch.store(
        source_pairs.groupBy("pair")
        .agg(F.min_by(block_key, "source").alias("family"), F.count("*").alias("count"))
        .where(F.col("count") > _MAX_RARE_OCCURRENCES)
        .drop("count")
    )
    with_families = [
        scratch.store(lookup_join(x, families, "left", on=["pair"]))
        for x in (query_pairs, source_pairs)
    ]
    scratch.release(source_pairs, families)
    return with_families


def _group_pairs_by_doc(pairs: DataFrame) -> DataFrame:
    """Collect, per ``doc``, each pair's ``starts`` and all positions (``places``) by ``family``."""
    doc_col, starts_col = pairs.drop("pair", "family").columns
    family_positions = F.transform(
        starts_col, lambda pos: F.struct("family", pos.alias("places"))
    )
    return (
        pairs.groupBy(F.col(doc_col).alias("doc"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pair", starts_col))).alias(
                "starts"
            ),
            F.sort_array(F.flatten(F.collect_set(family_positions))).alias("spots"),
        )
        .select("doc", "starts", "spots.family", "spots.places")
    )


def _probed_partners(
    queries: DataFrame,
    sources: DataFrame,
    words: DataFrame,
    matching: MatchConfig,
    scratch: Scratch,
) -> DataFrame:
    """Pair each ``doc`` with every earlier ``source`` that has one of its probes near its family."""
    window_edits = matching.window_edits
    radius = matching.reach + max(window_edits.values())
    input_columns = "words", "family", "places"

    nearby_pieces = _map_rows(
        sources, partial(pieces_near, radius=radius), _PIECES_SCHEMA, *input_columns
    )
    source_pieces = sources.join(words, "doc").select(
        "doc", F.explode(F.array_distinct(nearby_pieces["piece"]))
    )
    source_pieces = scratch.store(source_pieces.toDF("source", "piece"))
    counts = source_pieces.groupBy("piece").agg(
        F.min("source").alias("first"), F.count("*").alias("count")
    )
    counts = scratch.store(counts)

    new_pieces = counts.groupBy(F.col("first").alias("doc")).agg(
        F.collect_list("piece").alias("new")
    )
    list_pieces = partial(pieces_to_rank, radius=radius, window_edits=window_edits)
    query_pieces = scratch.store(
        queries.join(words, "doc")
        .join(new_pieces, "doc", "left")
        .withColumn("new", F.coalesce("new", F.array()))
        .select(
            "doc",
            F.inline(
                _map_rows(
                    queries, list_pieces, _SLOTTED_PIECES_SCHEMA, *input_columns, "new"
                )
            ),
        )
    )
    slot_entries = F.transform(
        "slots", lambda slot: F.struct("piece", slot.alias("slot"), "count")
    )
    pieces_by_doc = (
        lookup_join(query_pieces, counts, on=["piece"])
        .groupBy("doc")
        .agg(F.flatten(F.collect_list(slot_entries)).alias("shared"))
        .join(queries.select("doc", "places"), "doc")
        .join(words.select("doc", "size"), "doc")
        .select("doc", "shared.piece", "shared.slot", "shared.count", "places", "size")
    )
    select_probes = partial(rarest_probes, window_edits=window_edits)
    rarest_pieces = _map_rows(
        pieces_by_doc, select_probes, "array<long>", *pieces_by_doc.drop("doc").columns
    )
    probes = scratch.store(
        pieces_by_doc.select("doc", F.explode(rarest_pieces).alias("piece"))
    )
    scratch.release(query_pieces, counts)
    return (
        lookup_join(source_pieces, probes, on=["piece"])
        .where("source < doc")
        .select("doc", "source")
    )


def _find_shared_pairs(
    candidates: DataFrame, queries: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return ``xs`` and ``ys`` for every frequent pair a document shares with a candidate source."""
    query_starts = queries.select("doc", "starts").toDF("doc", "ours")
    source_starts = sources.select("doc", "starts").toDF("source", "theirs")
    zipped_starts = F.map_zip_with(
        "ours", "theirs", lambda _, x, y: F.struct(x.alias("xs"), y.alias("ys"))
    )
    shared_pairs = F.filter(
        F.map_values(zipped_starts),
        lambda pair: pair.xs.isNotNull() & pair.ys.isNotNull(),
    )
    # The query side has only uncovered pairs, so join it first and shuffle it with each candidate.
    joined = lookup_join(candidates, query_starts, on=["doc"]).join(
        source_starts, "source"
    )
    return joined.select("doc", "source", F.inline(shared_pairs)).distinct()


def _chain_match_positions(
    matches: pa.RecordBatch, matching: MatchConfig
) -> pa.RecordBatch:
    """Chain the anchors formed by the cross product of each row's ``xs`` and ``ys``."""
    (xs, x_offsets), (ys, y_offsets) = list_array_to_numpy(
        matches["xs"]
    ), list_array_to_numpy(matches["ys"])
    row_ids = segment_ids(x_offsets)
    y_counts = np.diff(y_offsets)[row_ids]
    query_positions = [
        matches["doc"].to_numpy()[row_ids],
        matches["source"].to_numpy()[row_ids],
        xs,
    ]
    anchors = [
        *np.repeat(query_positions, y_counts, axis=1),
        ys[concat_ranges(y_offsets[row_ids], y_counts)],
    ]
    return _build_chains(np.array(anchors), matching)


def _extract_uncovered_keys(
    xs: list[int],
    untils: list[int],
    seeds: list[int],
    counts: list[int],
    known: list[list[int]],
    cuts: list[list[int]] | None,
    matching: MatchConfig,
) -> tuple[list[tuple], list[tuple]]:
    """Return the rare seeds and the pairs of frequent seeds to use as join keys.

    Only seeds in ``known`` ranges with at least one word outside ``cuts`` are considered.
    """
    occurrences = np.array([xs, untils, seeds])
    size = max(untils) + matching.seed_words
    uncovered_cumsum = np.append(0, np.cumsum(~_coverage_mask(size, cuts or [])))
    is_eligible = _coverage_mask(size, known)[xs] & (
        uncovered_cumsum[occurrences[1] + matching.seed_words] > uncovered_cumsum[xs]
    )
    is_rare = np.array(counts) <= _MAX_RARE_OCCURRENCES
    rare_seeds = [
        (seed, x) for x, _, seed in occurrences[:, is_eligible & is_rare].T.tolist()
    ]
    return rare_seeds, _pairs(
        *occurrences[:, is_eligible & ~is_rare].tolist(), matching
    )


def _pairs(
    xs: list[int], untils: list[int], seeds: list[int], matching: MatchConfig
) -> list[tuple]:
    """Pair each seed with every possible next seed of its passage at least ``min_spread`` ahead."""
    starts_by_pair: dict[tuple[int, int], list[int]] = {}
    for x, until, seed in zip(xs, untils, seeds):
        min_pos = x + matching.min_spread
        # A collapsed seed also represents its later occurrences in a block of ``min_words`` words.
        low = bisect.bisect_left(xs, min_pos - min_pos % matching.min_words)
        high = bisect.bisect_left(xs, until + matching.min_spread + matching.max_step)
        for second_seed in {seeds[i] for i in range(low, high) if untils[i] >= min_pos}:
            starts_by_pair.setdefault((seed, second_seed), []).append(x)
    return [(*pair, starts) for pair, starts in starts_by_pair.items()]


def _earliest(alignments: DataFrame) -> DataFrame:
    """Deduplicate passages by document and range, keeping the earliest source."""
    key_columns = "doc", "start", "end"
    earliest_match = F.min(F.struct(*alignments.drop(*key_columns).columns)).alias(
        "match"
    )
    return (
        alignments.groupBy(*key_columns)
        .agg(earliest_match)
        .select(*key_columns, "match.*")
    )


def _build_chains(anchors: np.ndarray, matching: MatchConfig) -> pa.RecordBatch:
    """Build chains of any length. The rows of ``anchors`` are documents, sources, xs and ys."""
    anchors = anchors[:, np.lexsort([-anchors[3], *anchors[2::-1]])]
    anchors = anchors[:, np.diff(anchors, prepend=-1).any(axis=0)]
    # Back-to-back seeds already cover an exact match, so the overlapping ones are redundant.
    is_consecutive = (np.diff(anchors).T == (0, 0, 1, 1)).all(axis=1)
    is_redundant = np.zeros(anchors.shape[1], bool)
    is_redundant[1:-1] = (
        is_consecutive[:-1]
        & is_consecutive[1:]
        & (anchors[2, 1:-1] % matching.seed_words > 0)
    )
    doc_ids, positions = np.split(anchors[:, ~is_redundant], 2)
    matches = list(zip(*positions.tolist()))
    starts = np.flatnonzero(np.diff(doc_ids, prepend=-1).any(axis=0)).tolist()
    group_starts, chain_anchors, offsets = [], [], [0]
    for start, end in itertools.pairwise([*starts, len(matches)]):
        for chain in find_collinear_chains(matches[start:end], matching.reach):
            group_starts.append(start)
            chain_anchors += chain
            offsets.append(len(chain_anchors))
    xs, ys = (
        numpy_to_list_array(x, offsets)
        for x in np.array(chain_anchors, np.int32).reshape(-1, 2).T
    )
    return pa.record_batch(
        [*doc_ids[:, group_starts], xs, ys], names=["doc", "source", "xs", "ys"]
    )


def _align(chains: DataFrame, words: DataFrame, matching: MatchConfig) -> DataFrame:
    """Fetch just the words around each chain from both documents, and align them."""

    def extract_excerpt(positions_col: str) -> Column:
        start = F.greatest(F.array_min(positions_col) - matching.reach, F.lit(0))
        size = F.array_max(positions_col) + matching.reach - start
        return F.substring("words", 4 * start + 1, 4 * size)

    chain_columns = "doc", "source", "xs", "ys"
    # Both sides join to the same DataFrame, so that Spark shuffles the corpus only once.
    texts = words.select(F.col("doc").alias("holder"), "words")
    with_excerpts = (
        _join_source_words(chains, texts)
        .select(*chain_columns, extract_excerpt("ys").alias("theirs"))
        .join(texts, F.col("doc") == F.col("holder"))
        .select(*chain_columns, "theirs", extract_excerpt("xs").alias("ours"))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_ALIGNMENTS_SCHEMA))

    def align_batch(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), _SCREENED_CHAINS)
        spreads = [
            _compute_chain_spreads(batch[i : i + _SCREENED_CHAINS], matching)
            for i in starts
        ]
        candidate_mask = np.concatenate(spreads) >= matching.min_spread
        xs, ys, *excerpts = batch.filter(candidate_mask).flatten()
        rows = zip(
            _to_python_values(xs),
            _to_python_values(ys),
            *(_iter_sequences(*binary_to_typed_numpy(x)) for x in excerpts),
        )
        alignments = [
            _compute_alignments(*next(rows), matching) if is_candidate else []
            for is_candidate in candidate_mask
        ]
        return pa.array(alignments, arrow_type)

    inputs = F.struct("xs", "ys", "ours", "theirs")
    alignments = map_batches(
        with_excerpts.sparkSession, align_batch, _ALIGNMENTS_SCHEMA, inputs
    )
    return with_excerpts.select("doc", "source", F.inline(alignments)).distinct()


def _join_source_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``chains`` to their sources' ``words``, handling hot keys separately to avoid skew."""
    hot_keys = HotKeys.of(chains, "source")
    # Spark would push a filter on the source alone down to ``texts``, forcing another shuffle.
    regular_chains = chains.where(~hot_keys.matches() | F.col("doc").isNull())
    hot_texts = texts.withColumnRenamed("holder", "source").where(hot_keys.matches())
    return (
        regular_chains.join(texts, F.col("source") == F.col("holder"))
        .drop("holder")
        .unionByName(hot_keys.join(chains.where(hot_keys.matches()), hot_texts))
    )


def _compute_alignments(
    xs: list[int],
    ys: list[int],
    query_words: list[int],
    source_words: list[int],
    matching: MatchConfig,
) -> list[tuple]:
    x_offset = max(xs[0] - matching.reach, 0)
    y_offset = max(ys[0] - matching.reach, 0)
    chain = [(x - x_offset, y - y_offset) for x, y in zip(xs, ys)]
    alignments = align_chain(
        query_words, source_words, chain, matching.min_words, matching.min_identity
    )
    return [
        (
            *np.add(x[:4], [x_offset, x_offset, y_offset, y_offset]).tolist(),
            x.edits,
            x.identity,
        )
        for x in alignments
    ]


def _compute_chain_spreads(chains: pa.Array, matching: MatchConfig) -> np.ndarray:
    """Return each chain's largest distance between anchors or between n-grams its excerpts share."""
    xs, _, *excerpts = chains.flatten()
    (query_hashes, row_ids), (source_hashes, _) = (
        _hash_ngrams(side, matching.seed_words) for side in excerpts
    )
    shared_idx = np.flatnonzero(
        pc.is_in(query_hashes, pa.array(source_hashes)).to_numpy(zero_copy_only=False)
    )
    positions, offsets = list_array_to_numpy(xs)
    spreads = (positions[offsets[1:] - 1] - positions[offsets[:-1]]).astype(np.int64)
    row_ids = row_ids[shared_idx]
    np.maximum.at(
        spreads, row_ids, shared_idx - shared_idx[np.searchsorted(row_ids, row_ids)]
    )
    return spreads


def _hash_ngrams(excerpts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a fast, row-salted hash and the row id for each n-gram of ``length`` words."""
    words, offsets = binary_to_typed_numpy(excerpts)
    row_ids = segment_ids(offsets)
    hashes = row_ids[length - 1 :].copy()
    within_row = hashes == row_ids[: len(hashes)]
    for step in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += words[step : step + len(hashes)]
    return hashes[within_row], row_ids[: len(hashes)][within_row]


def _find_remaining_seeds(
    chained: DataFrame, words: DataFrame, alignments: DataFrame, matching: MatchConfig
) -> DataFrame:
    candidate_docs = (
        chained.select("doc", "known")
        .join(words, "doc")
        .join(alignments.groupBy("doc").agg(_collect_cut_ranges()), "doc", "left")
    )
    extract_seeds = partial(_extract_uncovered_ngrams, matching=matching)
    seeds = map_batches(
        words.sparkSession,
        extract_seeds,
        _SEEDS_SCHEMA,
        F.struct("words", "known", "cuts"),
    )
    return candidate_docs.select("doc", F.inline(seeds))


def _extract_uncovered_ngrams(texts: pa.Array, matching: MatchConfig) -> pa.Array:
    """Return seeds for the n-grams of ``min_words`` words in known ranges that overlap no cut."""
    packed_words, known, cuts = texts.flatten()
    words, offsets = binary_to_typed_numpy(packed_words)
    is_cut, is_known = np.zeros((2, len(words)), bool)
    for flags, column in ((is_cut, cuts), (is_known, known)):
        for offset, spans in zip(offsets.tolist(), column.to_pylist()):
            for start, end in spans or []:
                flags[offset + start : offset + end] = True
    seeds_per_ngram = matching.min_words - matching.seed_words + 1
    is_uncovered = _rolling_all_false(is_cut, matching.min_words)
    starts = np.flatnonzero(
        is_uncovered
        & _rolling_all_false(~is_known, seeds_per_ngram)[: len(is_uncovered)]
    )
    row_ids = np.searchsorted(offsets, starts, side="right") - 1
    within_row = starts + matching.min_words <= offsets[row_ids + 1]
    starts = starts[within_row]
    row_ids = row_ids[within_row]

    # Hash only the words in these n-grams, each once.
    steps = np.diff(starts, append=len(words)).clip(max=matching.min_words)
    hashes = hash_ngrams(words[concat_ranges(starts, steps)], matching.min_words)[
        lengths_to_offsets(steps)[:-1]
    ]
    return collapse_repeated_seeds(
        row_ids, starts - offsets[row_ids], hashes, matching.min_words, len(texts)
    )


def _rolling_all_false(flags: np.ndarray, width: int) -> np.ndarray:
    """Return whether all flags are false in each sliding window of size ``width``."""
    prefix_sums = np.cumsum(np.append(False, flags), dtype=np.int32)
    return prefix_sums[width:] == prefix_sums[:-width]


def _coverage_mask(size: int, ranges: list[list[int]]) -> np.ndarray:
    covered = np.zeros(size, bool)
    for start, end in ranges:
        covered[start:end] = True
    return covered


def _remove_word_ranges(text: str, cuts: list[list[int]] | None) -> str | None:
    if cuts is None:
        return None
    data = np.frombuffer(text.encode(), np.uint8)
    starts = TokenizedTexts.of(pa.array([text]), WHITESPACE_WORD_PATTERN).starts
    keep_mask = np.append(True, ~_coverage_mask(len(starts), cuts))
    return (
        data[np.repeat(keep_mask, np.diff(starts, prepend=0, append=len(data)))]
        .tobytes()
        .decode()
    )
