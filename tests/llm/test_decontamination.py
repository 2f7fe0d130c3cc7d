"""Tests that suffix-array search matches a brute-force sliding-window search."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtrail.llm import queries
from leadtrail.llm.decontamination import drop_contaminated, find_contamination
from leadtrail.llm.suffix_array import SENTINEL, SuffixArray
from tests.comparison import assert_rows, records
from tests.llm.corpora import (
    documents,
    plain_words,
    generate_text,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)


def benchmark(spark, texts):
    return spark.createDataFrame(
        pa.table({"item_id": range(len(texts)), "text": texts})
    )


def build_ngram_index(items, length):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - length + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + length])].add(item_id)
    return ngram_index


def find_ngram_matches(words, ngram_index):
    hit_positions, item_ids = set(), set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in ngram_index:
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[ngram]
    return sorted(hit_positions), sorted(str(item_id) for item_id in item_ids - {None})


def longest_match(words, items):
    matches = [
        (-length, start, str(item_id), item_start)
        for item_id, item_words in enumerate(map(plain_words, items))
        for start in range(len(words))
        for item_start in range(len(item_words))
        for length in range(1, len(item_words) - item_start + 1)
        if words[start : start + length] == item_words[item_start : item_start + length]
    ]
    if not matches:
        return None
    length, start, item_id, item_start = min(matches)
    return {
        "words": -length,
        "start": start,
        "item_id": item_id,
        "item_start": item_start,
    }


def test_report_matches_brute_force(spark, corpus):
    ngram_index = build_ngram_index(read_stored_rows(corpus, "benchmark"), 13)
    expected = []
    for doc_id, text in read_stored_rows(corpus):
        words = plain_words(text)
        hit_positions, item_ids = find_ngram_matches(words, ngram_index)
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                is_contaminated,
            )
        )
    report = queries.benchmark_contamination(spark, corpus)
    assert_rows(report.select(report.columns[:6]), expected)


@pytest.mark.parametrize("block_bytes, shard_bytes", [(10**6, 10**6), (60, 100)])
def test_results_are_independent_of_block_and_shard_size(
    spark, block_bytes, shard_bytes
):
    rng = random.Random(3)
    items = [" ".join(rng.choices("ab", k=rng.randint(3, 12))) for _ in range(12)]
    texts = [
        " ".join(rng.choices("aaaabbbbc", k=rng.randint(0, 40))) for _ in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    result_df = find_contamination(
        docs, benchmark(spark, items), 6, 5, block_bytes, shard_bytes
    )
    rows = records(result_df)
    ngram_index = build_ngram_index(enumerate(items), 6)
    assert len(rows) == len(texts)
    for row in rows:
        words = plain_words(row["text"])
        assert (row["hit_words"], row["item_ids"]) == find_ngram_matches(
            words, ngram_index
        )
        assert row["longest_match"] == longest_match(words, items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    benchmark_text = generate_text(1, 13)
    texts = [
        f"{benchmark_text} {generate_text(2, 247)}",
        f"{benchmark_text} {generate_text(2, 248)}",
        benchmark_text[4:],
        None,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    clean_df = drop_contaminated(docs, benchmark(spark, [benchmark_text]))
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "contaminated"),
        [(doc_id, "extra") for doc_id in (1, 2, 3)],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 1, 5, SENTINEL]), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, SENTINEL]
    order = SuffixArray(np.array(symbols)).order.tolist()
    suffixes = [symbols[start : symbols.index(SENTINEL, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        index for index, symbol in enumerate(symbols) if symbol != SENTINEL
    ]
