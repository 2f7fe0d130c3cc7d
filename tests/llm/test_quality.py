"""Counts must be exact, and quality thresholds must depend on each document's language and source."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from leadtrail.llm import quality, queries
from tests.comparison import assert_rows, records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)


def counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            pos + i
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols, base_failed = re.findall("[#*$%&|<>]", text), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
    )
    return *metrics, num_repeated, base_failed


def make_table_like_text(seed):
    return generate_text(seed, 80).replace(" ", "| ")


def test_counts_match_brute_force(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    expected = [
        (doc_id, *counts(text or "")) for doc_id, text in read_stored_rows(corpus)
    ]
    assert_rows(verdicts_df.drop("kept", "outliers"), expected)
    assert verdicts_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, sample_corpus):
    labels = dict(read_stored_rows(sample_corpus, "labels", ["doc_id", "quality"]))
    verdicts_df = queries.quality_verdicts(spark, sample_corpus).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in records(verdicts_df)
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_thresholds_depend_on_language_and_source(spark):
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(n, make_table_like_text(n), None, "tables") for n in range(200, 260)]
    groups = [
        ("en", "news"),
        (None, "tables"),
        ("en", "tiny"),
        (None, None),
        ("fr", "tiny"),
    ]
    rows += [(-n, make_table_like_text(0), *group) for n, group in enumerate(groups, 1)]
    docs_df = with_clashing_columns(documents(spark, rows))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in (-2, -4, *range(260))])


def test_sketches_merge_exactly_and_approximate_quartiles(spark):
    rng = random.Random(0)
    texts = [
        generate_text(n, 60) + "x" * int(rng.expovariate(0.005)) for n in range(400)
    ]
    metrics_df = quality.add_quality_metrics(documents(spark, enumerate(texts)))
    sketches = [
        quality.sketch(metrics_df.filter(predicate))
        for predicate in ("doc_id < 90", "doc_id >= 90")
    ]
    merged_df = quality.merge_sketches(*sketches)
    assert_rows(merged_df, collect_sorted_tuples(quality.sketch(metrics_df)))

    (row,) = records(quality.compute_thresholds(merged_df, fence_width=0))
    mean_word_lengths = [counts(text)[1] / 60 for text in texts]
    exact_quartiles = np.quantile(
        mean_word_lengths, [0.25, 0.75], method="inverted_cdf"
    )
    assert list(row["limits"]["word_length"].values()) == pytest.approx(
        exact_quartiles, rel=0.011
    )
