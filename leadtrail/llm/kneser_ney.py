"""Two interpolated Kneser-Ney language models, one per class, estimated from shared counts.

All counts are continuation counts: each bigram or unigram is counted once per distinct preceding
word. Duplicates and boilerplate therefore carry no more weight than a single text.

The classes share one count table and split each count between them. An n-gram uses its observed
class share only if it is significantly more frequent in the marked class. Otherwise a bigram falls
back to the share of its last word, and a unigram to the corpus share. Rare n-grams thus get about
the same probability from both models, whereas independent models would give noisy estimates.

The models are estimated with joins and stored as a table of additive log-probability terms.
Scoring accumulates partial sums over bounded blocks, so a table of any size can be applied in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.frames import alias_columns, union_by_name
from leadtrail.functions.skew import lookup_join
from leadtrail.llm.columns import ALNUM_WORD_PATTERN, text_or_empty
from leadtrail.llm.ragged import segment_ids, to_struct_array, numpy_to_list_array
from leadtrail.llm.words import TokenizedTexts
from leadtrail.llm.workers import map_texts
from leadtrail.session import Scratch, materialize_to_parquet

DISCOUNT = 0.75
BLOCK_TERMS = 2_000_000
CLASSES = ("ordinary", "marked")
# Reserved word IDs: the start-of-text context, and the wildcard for a term's context or word.
TEXT_START, ANY_WORD = 0, 1

# To use its observed class share, an n-gram must exceed this odds ratio by this many nats of
# evidence. Smaller differences mostly reflect the language and topic mix of the labelled texts.
_MIN_ODDS_RATIO = 3.0
_MIN_EVIDENCE = 4.0


@dataclass(frozen=True)
class ClassModels:
    """Both models as a materialized ``terms`` table: ``context``, ``word`` and a value per class.

    The log-probability of a word given a context is the sum of all matching terms, with
    :data:`ANY_WORD` as a wildcard. At most four terms match: the floor shared by all words, the
    unigram's gain over that floor, the context's backoff weight, and the bigram's gain over backoff.
    """

    terms: DataFrame
    size: int


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each lowercased word, and each text's offset into the hashes."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), ALNUM_WORD_PATTERN)
    return (
        np.maximum(words.hashes().astype(np.uint32), ANY_WORD + 1).view(np.int32),
        words.offsets,
    )


def fit_class_models(examples: DataFrame) -> ClassModels | None:
    """Fit both models on all ``examples``, which have ``text`` and ``marked`` (0 or 1) columns.

    Singleton bigrams are fully discounted, so they contribute only through backoff.
    Returns None unless both classes contain words.
    """
    with Scratch() as scratch:
        bigrams = scratch.store(_count_bigrams(examples))
        unigrams = scratch.store(_count_continuations(bigrams, "word"))
        total_count, marked_count = unigrams.agg(
            F.sum("count"), F.sum("marked")
        ).first()
        if not total_count or not 0 < marked_count < total_count:
            return None
        corpus_share = F.lit(marked_count / total_count)
        unigram_probs, floor_probs = _compute_unigram_probabilities(
            unigrams.withColumn("share", _estimate_class_share(corpus_share))
        )

        repeated_bigrams = lookup_join(
            bigrams.where(F.col("count") > 1), unigram_probs, on=["word"]
        )
        repeated_bigrams = scratch.store(
            repeated_bigrams.withColumn(
                "share", _estimate_class_share(F.col("word_share"))
            )
        )
        singleton_bigrams = bigrams.where(F.col("count") == 1).withColumn(
            "share", corpus_share
        )
        context_masses = scratch.store(
            _compute_context_masses(
                union_by_name([repeated_bigrams, singleton_bigrams])
            )
        )
        term_dfs = [
            *_build_unigram_terms(unigram_probs, floor_probs),
            *_build_context_terms(repeated_bigrams, context_masses),
        ]
        terms = materialize_to_parquet(
            union_by_name(term_dfs).fillna(ANY_WORD, ["context", "word"])
        )
    return ClassModels(terms, terms.count())


def with_log_ratio(
    docs: DataFrame, models: ClassModels, terms_per_block: int = BLOCK_TERMS
) -> DataFrame:
    """Add ``log_ratio``: marked minus ordinary log-likelihood per word, or null if there are no words.

    Terms are broadcast in blocks of up to roughly ``terms_per_block``, and the texts are scanned
    once per block. A single block needs no shuffle. Partial scores from additional blocks are
    summed per distinct text and joined back once. The block size does not affect the result.
    """
    partial_scores = (
        _score_block(docs.sparkSession, block)
        for block in _iter_term_blocks(models, terms_per_block)
    )
    join_key = F.sha2(text_or_empty(), 256).alias("key")
    keyed_docs = docs.select(F.struct("*").alias("row"), "text", join_key)
    log_ratio = F.col("first")
    scored_docs = keyed_docs.select(
        "row", "key", F.explode(F.array(next(partial_scores))).alias("first")
    )
    if models.size > terms_per_block:
        scored_docs = lookup_join(
            scored_docs, _materialize_score_sum(keyed_docs, partial_scores), on=["key"]
        )
        log_ratio += F.col("further")
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("log_ratio").columns
    ]
    return scored_docs.select(*passthrough_cols, log_ratio.alias("log_ratio"))


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Compute the continuation ``count`` and its marked portion per ``context`` and ``word``."""
    schema = "array<struct<before:int, context:int, word:int>>"
    trigrams = (
        examples.select(
            "marked",
            F.inline(map_texts(examples.sparkSession, _extract_trigrams, schema)),
        )
        .groupBy("before", "context", "word")
        .agg(F.count("*").alias("count"), F.sum("marked").alias("marked"))
    )
    return _count_continuations(trigrams, "context", "word")


def _count_continuations(ngrams: DataFrame, *suffix_cols: str) -> DataFrame:
    """Count the n-grams that end in each suffix and sum their marked shares."""
    share = F.col("marked") / F.col("count")
    return ngrams.groupBy(*suffix_cols).agg(
        F.count("*").alias("count"), F.sum(share).alias("marked")
    )


def _estimate_class_share(prior: Column) -> Column:
    """Estimate the marked share of a count, shrinking to ``prior`` unless significantly above it."""
    marked, count = F.col("marked"), F.col("count")
    threshold = _MIN_ODDS_RATIO * prior / (1 + (_MIN_ODDS_RATIO - 1) * prior)
    observed = (marked + prior) / (count + 1)
    evidence = marked * F.log(observed / threshold) + (count - marked) * F.log(
        (1 - observed) / (1 - threshold)
    )
    weight = 0.5 + 0.5 * F.tanh((evidence - _MIN_EVIDENCE) / 2)
    return F.when(observed > threshold, prior + weight * (observed - prior)).otherwise(
        prior
    )


def _split_count_by_class(count: Column) -> dict[str, Column]:
    """Split ``count`` between the classes according to the row's ``share``."""
    return dict(zip(CLASSES, [count * (1 - F.col("share")), count * F.col("share")]))


def _mass_aggregates(discount: Column) -> list[Column]:
    """Build per-class aggregates for the total count (``mass``) and total discount (``freed``)."""

    def sum_by_class(count: Column) -> Column:
        return F.struct(
            *alias_columns(
                {
                    name: F.sum(class_count)
                    for name, class_count in _split_count_by_class(count).items()
                }
            )
        )

    return alias_columns(
        {"mass": sum_by_class(F.col("count")), "freed": sum_by_class(discount)}
    )


def _compute_unigram_probabilities(
    unigrams: DataFrame,
) -> tuple[DataFrame, dict[str, float]]:
    """Return each class's unigram probabilities (``chance``) and out-of-vocabulary probability."""
    vocab_size, mass, discount_mass = unigrams.agg(
        F.count("*"), *_mass_aggregates(F.lit(DISCOUNT))
    ).first()
    floor_probs = {
        name: discount_mass[name] / mass[name] / (vocab_size + 1) for name in CLASSES
    }
    discounted_counts = _split_count_by_class(F.col("count") - DISCOUNT)
    probs = F.struct(
        *alias_columns(
            {
                name: discounted_counts[name] / mass[name] + floor_probs[name]
                for name in CLASSES
            }
        )
    )
    return (
        unigrams.select(
            "word", *alias_columns({"word_share": F.col("share"), "chance": probs})
        ),
        floor_probs,
    )


def _compute_context_masses(bigrams: DataFrame) -> DataFrame:
    """Compute :func:`_mass_aggregates` per ``context``, excluding contexts that back off entirely."""
    discount = F.when(F.col("count") > 1, DISCOUNT).otherwise(1.0)
    context_masses = bigrams.groupBy("context").agg(
        *_mass_aggregates(discount), F.max("count").alias("largest")
    )
    return context_masses.where(F.col("largest") > 1).drop("largest")


def _build_unigram_terms(
    unigram_probs: DataFrame, floor_probs: dict[str, float]
) -> list[DataFrame]:
    log_floor = {name: F.lit(math.log(floor_probs[name])) for name in CLASSES}
    gain = {name: F.log(F.col("chance")[name] / floor_probs[name]) for name in CLASSES}
    one_row = unigram_probs.sparkSession.range(1, numPartitions=1)
    return [
        one_row.select(*alias_columns(log_floor)),
        unigram_probs.select("word", *alias_columns(gain)),
    ]


def _build_context_terms(
    repeated_bigrams: DataFrame, context_masses: DataFrame
) -> list[DataFrame]:
    discounted_counts = _split_count_by_class(F.col("count") - DISCOUNT)
    discount_mass = F.col("freed")
    backoff = {
        name: F.log(discount_mass[name] / F.col("mass")[name]) for name in CLASSES
    }
    gain = {
        name: F.log1p(
            discounted_counts[name] / discount_mass[name] / F.col("chance")[name]
        )
        for name in CLASSES
    }
    return [
        context_masses.select("context", *alias_columns(backoff)),
        lookup_join(repeated_bigrams, context_masses, on=["context"]).select(
            "context", "word", *alias_columns(gain)
        ),
    ]


@dataclass(frozen=True)
class _TermBlock:
    """A block of terms. ``values`` are marked minus ordinary, with a trailing 0 for missing keys."""

    keys: pd.Index
    values: np.ndarray

    def mean_per_word(self, texts: pa.Array) -> pa.Array:
        """Return this block's contribution to each text's per-word log-likelihood ratio."""
        word_ids, offsets = hash_words(texts)
        wildcard = np.array([ANY_WORD], np.int32)
        word_counts = np.diff(offsets)
        word_scores = np.zeros(len(word_ids))
        for contexts in (_previous_word_ids(word_ids, offsets), wildcard):
            for words in (word_ids, wildcard):
                word_scores += self.values[
                    self.keys.get_indexer(_pack_bigram_keys(contexts, words))
                ]
        totals = np.bincount(segment_ids(offsets), word_scores, len(word_counts))
        return pa.array(totals / word_counts.clip(1), mask=word_counts == 0)


def _iter_term_blocks(
    models: ClassModels, terms_per_block: int
) -> Iterator[_TermBlock]:
    num_blocks = math.ceil(models.size / terms_per_block)
    block_id_col = F.pmod(F.xxhash64("context", "word"), F.lit(num_blocks))
    log_ratio = (F.col("marked") - F.col("ordinary")).cast("float")
    for block_id in range(num_blocks):
        table = (
            models.terms.where(block_id_col == block_id)
            .select("context", "word", log_ratio)
            .toArrow()
        )
        contexts, words, values = (column.to_numpy() for column in table.columns)
        yield _TermBlock(
            pd.Index(_pack_bigram_keys(contexts, words)),
            np.append(values, np.float32(0)),
        )


def _score_block(spark: SparkSession, block: _TermBlock) -> Column:
    broadcast_block = spark.sparkContext.broadcast(block)
    return map_texts(
        spark, lambda texts: broadcast_block.value.mean_per_word(texts), "double"
    )


def _materialize_score_sum(
    keyed_docs: DataFrame, partial_scores: Iterable[Column]
) -> DataFrame:
    """Materialize the sum of partial scores per ``key`` as ``further``, with one scan per score."""
    with Scratch() as scratch:
        score_dfs = [
            scratch.store(
                keyed_docs.select("key", score.alias("part")).dropDuplicates(["key"])
            )
            for score in partial_scores
        ]
        return materialize_to_parquet(
            union_by_name(score_dfs).groupBy("key").agg(F.sum("part").alias("further"))
        )


def _extract_trigrams(texts: pa.Array) -> pa.Array:
    word_ids, offsets = hash_words(texts)
    context_ids = _previous_word_ids(word_ids, offsets)
    trigrams = to_struct_array(
        before=_previous_word_ids(context_ids, offsets),
        context=context_ids,
        word=word_ids,
    )
    return numpy_to_list_array(trigrams, offsets)


def _previous_word_ids(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    shifted = np.roll(word_ids, 1)
    shifted[offsets[offsets < len(word_ids)]] = TEXT_START
    return shifted


def _pack_bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts.astype(np.int64) << 32 | words.view(np.uint32)
