"""Tests that phrase matching is exact and the filtered join matches an all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from leadtrail.llm import queries
from leadtrail.llm.containment import containment_join
from leadtrail.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.comparison import assert_rows, records
from tests.llm.corpora import documents, plain_words, generate_text, read_stored_rows


def get_license_labels(spark, texts):
    result_df = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [row["labels"] for row in records(result_df)]


def test_phrase_search_matches_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_stored_rows(corpus):
        words = plain_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    report = queries.license_labels(spark, corpus)
    assert_rows(report.drop("labels", "score"), expected)
    for row in records(report):
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(5)
    tokens = [f"t{index}" for index in range(25)]
    weights = [1 / (rank + 1) for rank in range(25)]
    templates = [
        set(rng.choices(tokens[:20], weights[:20], k=size)) for size in range(1, 30)
    ]
    token_lists = [
        rng.choices(tokens, weights, k=rng.randint(1, 50)) for _ in range(300)
    ]
    rows = [
        {"name": name, "token": token}
        for name, doc_tokens in enumerate(token_lists)
        for token in doc_tokens
    ]
    tokens_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    expected = [
        (name, template_id, containment)
        for name, doc_tokens in enumerate(token_lists)
        for template_id, template in enumerate(templates)
        if (containment := len(template.intersection(doc_tokens)) / len(template))
        >= threshold
    ]
    assert_rows(containment_join(tokens_df, ["name"], templates, threshold), expected)


def test_each_template_gets_its_own_label(spark):
    texts = [
        f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    assert get_license_labels(spark, texts) == [
        [template.label] for template in TEMPLATES
    ]


def test_detects_reworded_notice_at_any_position(spark):
    notice = (
        "# Permission is hereby GRANTED, free of charge, to any\n# human being obtaining a copy of "
        "this software and associated\n# documentation files"
    )
    texts = [
        f"{generate_text(1, offset)} {notice} {generate_text(2, 50)}"
        for offset in range(70)
    ]
    assert get_license_labels(spark, texts) == [["mit"]] * 70


def test_labels_distant_notices_from_same_family_separately(spark):
    exact = "GNU Lesser General Public License"
    # Synthetic paraphrase, not actual license text.
    reworded = "GNU General Public License as issued by the Free Software Foundation, either version 3"
    texts = [
        f"{exact} {generate_text(1, 200)} {reworded}",
        f"{reworded} {generate_text(1, 200)} {exact}",
    ]
    assert get_license_labels(spark, texts) == [["gpl-3", "lgpl"]] * 2


def test_ignores_scattered_license_keywords(spark):
    texts = [
        "rights were reserved by all",
        f"all rights {generate_text(1, 200)} rights reserved",
    ]
    assert get_license_labels(spark, texts) == [[], []]
