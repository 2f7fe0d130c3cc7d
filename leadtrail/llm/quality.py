"""Quality rules whose cutoffs adapt to each language and source, with built-in functions only.

What is a normal word length or share of symbols differs between German and English, or between a
forum and a code host. So each signal is summarised per language and source in a quantile sketch,
and a document fails when it lies far outside the quartiles of its own group. Unlike a percentile
cutoff, such a fence removes nothing from a group that is all good.

A sketch is a histogram over logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge
exactly by adding counts, so they can be stored per crawl and do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.functions.frames import alias_columns, union_by_name, explode_records
from leadtrail.functions.skew import lookup_join
from leadtrail.llm.columns import (
    WHITESPACE_WORD_PATTERN,
    let,
    extract_matches,
    text_or_empty,
    with_struct_fields,
)
from leadtrail.session import materialize_to_parquet

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_DOCUMENTS = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# A quantile is off by at most 1% of its value plus the resolution. That takes under 1,600 buckets.
_BUCKET_WIDTH = math.log(1.02)
_RESOLUTION = 1e-4


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that should not be too high, nor too low if it is ``two_sided``.

    ``min_spread`` stands in for the interquartile range where most of a group has one value, so
    that a single symbol is no outlier among documents that have none.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """The signal of a measured document, and 0 for one without words."""
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.3, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    fence_width: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Each row's ``keep`` columns, group, counts and verdict, by thresholds from these same rows.

    The texts are read once. A null text has no words and fails the base rule. A null language or
    source is a group like any other. Repeated rows each count, and each gets its verdict.
    """
    carried = list(dict.fromkeys([*keep, *GROUP_COLUMNS]))
    measured = add_quality_metrics(docs.select(*dict.fromkeys([*carried, "text"])))
    stored = materialize_to_parquet(
        measured if "text" in keep else measured.drop("text")
    )
    limits = compute_thresholds(
        materialize_to_parquet(sketch(stored)), fence_width, min_documents
    )
    return apply_thresholds(stored, materialize_to_parquet(limits))


def drop_low_quality(docs: DataFrame, fence_width: float = IQR_MULTIPLIER) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, unchanged."""
    wrapped = docs.select(*GROUP_COLUMNS, "text", F.struct("*").alias("original"))
    return (
        evaluate_quality(wrapped, ["original"], fence_width)
        .filter("kept")
        .select("original.*")
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts behind the signals, and ``base_failed`` for texts that no group should keep.

    Words lie between ASCII white space, and ``word_chars`` counts their code points. ``n_lines``
    counts lines with a word, and ``n_dup_lines`` those of them that equal an earlier line.
    ``n_repeat_words`` counts the words inside runs of three that occur more than once.
    """
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *alias_columns({name: value.cast("long") for name, value in values.items()})
        )

    worded = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    record = let(
        extract_matches(text, WHITESPACE_WORD_PATTERN),
        lambda w: let(worded, lambda x: counts(w, x)),
    )
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return with_struct_fields(docs, record).withColumn("base_failed", failed)


def sketch(measured: DataFrame) -> DataFrame:
    """The ``documents`` per group, ``signal`` and ``bucket``, of those that pass the base rule."""

    def bucket(signal: Signal) -> Column:
        return F.floor(F.log1p(signal.value() / _RESOLUTION) / _BUCKET_WIDTH + 0.5)

    buckets = explode_records(
        {"signal": signal.name, "bucket": bucket(signal)} for signal in SIGNALS
    )
    passing = measured.filter(~F.col("base_failed"))
    return merge_sketches(
        passing.select(*GROUP_COLUMNS, buckets, F.lit(1).alias("documents"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketch of all the documents behind ``sketches``."""
    keys = [*GROUP_COLUMNS, "signal", "bucket"]
    return (
        union_by_name(sketches)
        .groupBy(*keys)
        .agg(F.sum("documents").alias("documents"))
    )


def compute_thresholds(
    sketches: DataFrame,
    fence_width: float = IQR_MULTIPLIER,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Per group, ``limits``: each signal's ``low`` and ``high``, so many spreads off the quartiles.

    A group with too few documents uses the merged sketch of its language, or else of the corpus.
    """
    scopes = F.array(
        *[
            _group_join_key(GROUP_COLUMNS[:depth])
            for depth in range(len(GROUP_COLUMNS) + 1)
        ]
    )
    merged = (
        sketches.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
    )
    whole = Window.partitionBy("scope", "signal")
    ranked = merged.select(
        "*",
        F.sum("documents").over(whole.orderBy("bucket")).alias("so_far"),
        F.sum("documents").over(whole).alias("total"),
    )
    limits = F.struct(
        *[_outlier_bounds(signal, fence_width).alias(signal.name) for signal in SIGNALS]
    )
    fences = ranked.groupBy("scope").agg(
        F.max("total").alias("total"), limits.alias("limits")
    )

    choices = (
        sketches.select(*GROUP_COLUMNS).distinct().select("*", F.posexplode(scopes))
    )
    return (
        lookup_join(
            choices.toDF(*GROUP_COLUMNS, "depth", "scope"), fences, on=["scope"]
        )
        .filter((F.col("total") >= min_documents) | (F.col("depth") == 0))
        .groupBy(*GROUP_COLUMNS)
        .agg(F.max_by("limits", "depth").alias("limits"))
    )


def apply_thresholds(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``outliers``, the names of the signals beyond their group's limits, and ``kept``.

    A value on a limit is inside. A group without limits is judged by the base rule alone.
    """
    rows = measured.select(
        _group_join_key(GROUP_COLUMNS).alias("scope"),
        F.struct("*").alias("row"),
        *[signal.value().alias(signal.name) for signal in SIGNALS],
    )
    lookup = limits.select(_group_join_key(GROUP_COLUMNS).alias("scope"), "limits")

    def outlier(name: str) -> Column:
        fence = F.col("limits")[name]
        return F.when(
            (F.col(name) < fence["low"]) | (F.col(name) > fence["high"]), name
        )

    outliers = F.array_compact(F.array(*[outlier(signal.name) for signal in SIGNALS]))
    return lookup_join(rows, lookup, "left", on=["scope"]).select(
        *[
            F.col("row")[name].alias(name)
            for name in measured.drop("outliers", "kept").columns
        ],
        outliers.alias("outliers"),
        (~F.col("row.base_failed") & (F.size(outliers) == 0)).alias("kept"),
    )


def _group_join_key(columns: Sequence[str]) -> Column:
    """A join key for some of the group's columns, in which null is a value."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def _outlier_bounds(signal: Signal, width: float) -> Column:
    def quantile(share: float) -> Column:
        reached = (F.col("signal") == signal.name) & (
            F.col("so_far") >= share * F.col("total")
        )
        return (
            F.expm1(F.min(F.when(reached, F.col("bucket"))) * _BUCKET_WIDTH)
            * _RESOLUTION
        )

    lower, upper = quantile(0.25), quantile(0.75)
    margin = width * F.greatest(upper - lower, F.lit(signal.min_spread))
    low = lower - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (upper + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Sort cheap hashes to find the few runs that may repeat, then sort and compare those."""

    def run(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def repeated(items: Column, key_of: Callable[[Column], Column]) -> Column:
        def has_twin(ordered: Column) -> Column:
            def beside(item: Column, at: Column) -> Column:
                before, after = (key_of(F.get(ordered, at + step)) for step in (-1, 1))
                return (key_of(item) == before) | (key_of(item) == after)

            return F.filter(ordered, beside)

        return let(F.sort_array(items), has_twin)

    def hashed(_: Column, at: Column) -> Column:
        return F.shiftleft(F.hash(*run(at)).cast("long"), 32) + at

    def spelled(entry: Column) -> Column:
        at = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(F.concat_ws(" ", *run(at)).alias("run"), at.alias("at"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    suspects = repeated(
        F.transform(first_words, hashed), lambda entry: F.shiftright(entry, 32)
    )
    runs = repeated(F.transform(suspects, spelled), lambda entry: entry["run"])
    covered = F.transform(runs["at"], lambda at: F.array(at, at + 1, at + 2))
    return F.size(F.array_distinct(F.flatten(covered)))
