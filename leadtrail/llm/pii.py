"""Detect and mask PII using validated patterns and a skip-chain conditional random field (CRF).

The patterns find unambiguous matches. The CRF adds names, addresses, and numbers that use another
format or fail validation. Its skip edges propagate the label of one clear mention, such as
"Dr. Weller", to every other "Weller" in the document. Each document is labelled entirely in one
task, so there is no shuffle. The model has a fixed size and is broadcast.
"""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.llm.columns import text_or_empty, with_struct_fields
from leadtrail.llm.pii_examples import KINDS, Example, generate_annotated_examples
from leadtrail.llm.pii_graph import CHAIN, NUM_FEATURES, Mentions
from leadtrail.llm.pii_patterns import Span, pattern_spans
from leadtrail.llm.skip_chain import SkipChainModel
from leadtrail.llm.workers import map_texts

SAMPLE_LINES = 3000
NUM_EXAMPLES = 1500

_LABELS = ("ordinary", *KINDS)
_MAX_LINE_LENGTH = 1000
_SPANS_SCHEMA = "array<struct<kind:string, start:long, end:long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(
    docs: DataFrame, sample_lines: int = SAMPLE_LINES, num_examples: int = NUM_EXAMPLES
) -> Tagger:
    """Train a tagger for an unlabelled corpus; see :mod:`leadtrail.llm.pii_examples`.

    Background text comes from at most ``sample_lines`` lines, one each from documents sampled by
    text hash. If there are no documents, the tagger is trained on synthetic sentences only.
    """
    text = text_or_empty()
    sample_hash = F.shiftrightunsigned(F.xxhash64(text), 11)
    lines = F.filter(
        F.split(text, "\n"), lambda x: F.length(x).between(1, _MAX_LINE_LENGTH)
    )
    line = F.get(lines, F.try_mod(sample_hash, F.size(lines)).cast("int")).alias("line")
    sampled_df = docs.filter(
        sample_hash / 2.0**53 * docs.count() < sample_lines
    ).select(line)
    sample = (
        sampled_df.dropna().distinct().orderBy(F.xxhash64("line")).take(sample_lines)
    )
    return Tagger.fit(
        generate_annotated_examples([row.line for row in sample], num_examples)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``, arrays of ``(kind, start, end)`` in code points.

    ``spans`` contains all pattern spans plus the CRF spans that overlap none of them, sorted by
    start. Rows are labelled independently, including duplicates. Null and empty texts have no spans.
    """
    spark = docs.sparkSession
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def find_spans(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(spans, _SPANS_ARROW_TYPE)
            for spans in zip(*broadcast_tagger.value.find(texts))
        ]
        return pa.StructArray.from_arrays(columns, ["pattern_spans", "spans"])

    return with_struct_fields(
        docs,
        map_texts(
            spark, find_spans, f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
        ),
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. No row is dropped.

    Overlapping spans are merged into one mask with the first span's kind. A null text stays null.
    """
    spark = docs.sparkSession
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def mask_texts(texts: pa.Array) -> pa.Array:
        tagged_texts = zip(texts.to_pylist(), broadcast_tagger.value.find(texts))
        return pa.array(
            [_mask_spans(text, spans) for text, (_, spans) in tagged_texts], pa.string()
        )

    masked = map_texts(spark, mask_texts, "string")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))


@dataclass(frozen=True)
class Tagger:
    """A trained CRF that tags tokens whose probability of being PII is at least ``confidence``."""

    model: SkipChainModel
    confidence: float = 0.7

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> Tagger:
        """Train on ``(text, spans)`` examples whose span kinds are in :data:`KINDS`."""
        mentions = Mentions.of(pa.array([text for text, _ in examples], pa.string()))
        labels = np.zeros(len(mentions.texts), np.int64)
        bounds = np.searchsorted(mentions.texts, np.arange(len(examples) + 1))
        for (_, spans), (first, last) in zip(examples, itertools.pairwise(bounds)):
            for kind, start, end in spans:
                low, high = first + np.searchsorted(
                    mentions.starts[first:last], [start, end]
                )
                labels[low:high] = _LABELS.index(kind)
        return cls(
            SkipChainModel.fit(mentions.graph, labels, (NUM_FEATURES, len(_LABELS)))
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield each text's pattern spans and its combined pattern and CRF spans."""
        for text, crf_spans in zip(texts.to_pylist(), self.tag(texts)):
            pattern_matches = pattern_spans(text)
            starts = [span.start for span in pattern_matches]
            max_ends = [
                0,
                *itertools.accumulate((span.end for span in pattern_matches), max),
            ]
            non_overlapping = [
                x
                for x in crf_spans
                if max_ends[bisect.bisect_left(starts, x.end)] <= x.start
            ]
            yield pattern_matches, sorted(
                pattern_matches + non_overlapping, key=lambda span: span.start
            )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's CRF spans, merging same-label tokens linked by chain edges."""
        mentions = Mentions.of(texts)
        labels = self.model.decode(mentions.graph, self.confidence)
        nodes = np.flatnonzero(labels)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        expected_next = None
        for node, label in zip(nodes.tolist(), labels[nodes].tolist()):
            text_spans = spans[mentions.texts[node]]
            start = (
                text_spans.pop().start
                if expected_next == (node, label)
                else int(mentions.starts[node])
            )
            text_spans.append(Span(_LABELS[label], start, int(mentions.ends[node])))
            expected_next = mentions.graph.successors[CHAIN, node], label
        return spans


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
