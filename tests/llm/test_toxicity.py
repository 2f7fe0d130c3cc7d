"""The language models must be valid probability distributions and accurate on held-out labels."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadtrail.llm import queries
from leadtrail.llm.kneser_ney import ANY_WORD, CLASSES, TEXT_START, hash_words
from leadtrail.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparison import assert_rows, records, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_text,
    write_corpus,
    read_stored_rows,
    with_clashing_columns,
)


def make_message(doc_id):
    """Generate a synthetic message; every fourth is toxic, based on the order of two benign words."""
    words = generate_text(doc_id, 60).split()
    rng = random.Random(doc_id)
    for segment in range(3):
        words[20 * segment + rng.randrange(19)] = (
            "lost get" if doc_id % 4 else "get lost"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def messages(spark):
    docs_df = documents(
        spark, [(doc_id, make_message(doc_id)) for doc_id in range(400)]
    )
    labels = [int(doc_id % 4 == 0) for doc_id in range(300)]
    return docs_df, spark.createDataFrame(
        pa.table({"doc_id": range(300), "toxic": labels})
    )


@pytest.fixture(scope="module")
def model(messages):
    return fit_toxicity(*messages)


@pytest.fixture(scope="module")
def terms(model):
    rows = model.models.terms.select("context", "word", *CLASSES).collect()
    return {(context, word): np.array(values) for context, word, *values in rows}


def get_log_probabilities(terms, context, word):
    """Return log P(word | context) under the non-toxic and toxic models."""
    keys = itertools.product((context, ANY_WORD), (word, ANY_WORD))
    return sum(terms.get(key, 0) for key in keys)


def test_every_row_gets_a_score(spark, corpus):
    rows = records(queries.toxicity_scores(spark, corpus))
    assert Counter(row["doc_id"] for row in rows) == Counter(
        x for x, _ in read_stored_rows(corpus)
    )
    for row in rows:
        fold = row["doc_id"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 5
        assert row["held_out"] is (fold == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", ["doc_id", "toxic"]))
    rows = records(queries.toxicity_scores(spark, data_dir).filter("held_out"))
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip_held_out):
        held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(100)]
        labels = [
            (n, int((n % 4 == 0) ^ (flip_held_out and held_out[n]))) for n in range(100)
        ]
        docs = [(doc_id, make_message(doc_id)) for doc_id in range(100)]
        data_dir = write_corpus(tmp_path_factory.mktemp("labels"), docs, labels)
        return queries.toxicity_scores(spark, data_dir)

    assert_rows(compute_scores(True), collect_sorted_tuples(compute_scores(False)))


def test_detects_toxicity_from_word_order_alone(spark, model):
    unseen_rows = [(doc_id, make_message(doc_id)) for doc_id in range(300, 400)] + [
        (None, None),
        (1, "?"),
    ]
    docs_df = with_clashing_columns(documents(spark, unseen_rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(n,) for n, _ in unseen_rows if n is None or n % 4],
    )


def test_conditional_probabilities_sum_to_one_for_both_models(terms):
    unknown_word = 12345
    words = [word for context, word in terms if context == ANY_WORD != word]
    top_contexts = Counter(
        context for context, _ in terms if context != ANY_WORD
    ).most_common(5)
    for context in [*dict(top_contexts), *words[:5], TEXT_START, unknown_word]:
        probabilities = np.exp(
            [
                get_log_probabilities(terms, context, word)
                for word in [*words, unknown_word]
            ]
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1], abs=1e-9)


def test_terms_include_every_training_word_and_repeated_bigram(terms):
    trigrams = set()
    for doc_id in range(300):
        ids = [
            TEXT_START,
            TEXT_START,
            *hash_words(pa.array([make_message(doc_id)]))[0].tolist(),
        ]
        trigrams.update(zip(ids, ids[1:], ids[2:]))
    bigrams = Counter(trigram[1:] for trigram in trigrams)
    assert {key for key in terms if ANY_WORD not in key} == {
        x for x in bigrams if bigrams[x] > 1
    }
    assert all((ANY_WORD, word) in terms for _, word in bigrams)


@pytest.mark.parametrize("blocks", [1, 3])
def test_log_ratios_match_per_word_reference_for_any_block_count(
    spark, model, terms, blocks
):
    def compute_log_ratio(text):
        ids = hash_words(pa.array([text or ""]))[0].tolist()
        log_probs = [
            get_log_probabilities(terms, *pair)
            for pair in itertools.pairwise([TEXT_START, *ids])
        ]
        return (
            np.mean([toxic - non_toxic for non_toxic, toxic in log_probs])
            if log_probs
            else None
        )

    rows = [(doc_id, make_message(doc_id)) for doc_id in range(295, 305)] * 2
    rows += [
        (None, None),
        (1, ""),
        (1, "?"),
        (2, "unheard"),
        (None, "get lost " * 20_000),
    ]
    docs_df = documents(spark, rows)
    terms_per_block = model.models.size // blocks + 1
    scored_rows = records(
        score_toxicity(with_clashing_columns(docs_df), model, terms_per_block)
    )
    assert Counter((row["doc_id"], row["text"]) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row["log_ratio"] == pytest.approx(
            compute_log_ratio(row["text"]), abs=1e-6
        )
    assert score_toxicity(documents(spark, []), model, terms_per_block).isEmpty()


def test_max_rows_per_class_limits_training_but_not_scoring(messages, terms):
    model = fit_toxicity(*messages, TrainingConfig(max_rows_per_class=40))
    assert 0 < model.models.size < len(terms)
    predictions_df = score_toxicity(messages[0], model).select(
        "doc_id", F.col("score") >= 0.5
    )
    assert_rows(predictions_df, [(doc_id, doc_id % 4 == 0) for doc_id in range(400)])


def test_single_class_training_data_yields_zero_scores(messages):
    docs_df, labels_df = messages
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels_df.filter("toxic = 1"))
    )
    assert_rows(scored_df.select("score").distinct(), [(0.0,)])
