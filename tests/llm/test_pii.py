"""Pattern spans must be exact, and the CRF must be accurate and consistent within a document.

All names, addresses and numbers in these tests are synthetic.
"""

import itertools
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtrail.llm import pii, queries
from leadtrail.llm.pii_examples import generate_annotated_examples
from leadtrail.llm.pii_graph import SKIP
from leadtrail.llm.pii_patterns import pattern_spans
from leadtrail.llm.skip_chain import Graph, SkipChainModel
from tests.comparison import assert_rows, records
from tests.llm.corpora import (
    documents,
    generate_text,
    sha256,
    read_stored_rows,
    with_clashing_columns,
)


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_card(text):
    luhn_digits = "".join(
        str(int(x) * (1 + pos % 2))
        for pos, x in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(extract_digits(x)) <= 15),
}


def find_reference_spans(text):
    # Mask long runs of one character: they contain no match and take quadratic time to search.
    text = re.sub(r"(?<!\S)(\w)\1{999,}(?!\S)", lambda run: "?" * len(run[0]), text)
    spans = [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    lines = [generate_text(seed, 8).capitalize() + "." for seed in range(300)]
    return pii.Tagger.fit(generate_annotated_examples(lines, pii.NUM_EXAMPLES))


def get_tagged_entities(tagger, text):
    (spans,) = tagger.tag(pa.array([text]))
    return [(entity_type, text[start:end]) for entity_type, start, end in spans]


def test_report_matches_reference_regex_search(spark, corpus):
    expected, spans_by_digest = [], {}
    for doc_id, text in read_stored_rows(corpus):
        spans = find_reference_spans(text or "")
        serialized = ["{}:{}:{}".format(*span) for span in spans]
        spans_by_digest[digest := sha256(",".join(serialized))] = set(serialized)
        expected.append(
            (
                doc_id,
                *[sum(x[0] == entity_type for x in spans) for entity_type in RULES],
                digest,
            )
        )
    report_df = queries.personal_data_spans(spark, corpus)
    assert_rows(report_df.drop("spans"), expected)
    assert all(
        spans_by_digest[row["base_sha256"]] <= set(row["spans"].split(","))
        for row in records(report_df)
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.. -+(\n", "1", "0.2", "256", "4111", "1111", "b.c"])
    )
)
def test_linear_time_search_matches_reference_spans(parts):
    assert pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, gold_spans = zip(*generate_annotated_examples([], 300, seed=99))
    predictions = tagger.tag(pa.array(texts))
    true_positives = sum(
        len(set(spans) & set(gold)) for spans, gold in zip(predictions, gold_spans)
    )
    assert true_positives >= 0.95 * sum(
        map(len, predictions)
    ) and true_positives >= 0.9 * sum(map(len, gold_spans))


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(tagger):
    suffix = f" {generate_text(1, 5000)} and Weller left. {generate_text(2, 50)} for WELLER again."
    text = "Ask Dr. Weller about it." + suffix
    assert get_tagged_entities(tagger, text) == [
        ("person", name) for name in ("Weller", "Weller", "WELLER")
    ]
    assert tagger.tag(pa.array([text, suffix]))[1] == []

    pairwise = tagger.model.pairwise.copy()
    pairwise[SKIP] = 0
    assert (
        len(
            get_tagged_entities(
                pii.Tagger(replace(tagger.model, pairwise=pairwise)), text
            )
        )
        <= 1
    )


def test_tags_lowercase_mention_of_name_with_context_cue(tagger):
    suffix = f" {generate_text(1, 200)} and weller left. {generate_text(2, 50)} for Weller again."
    text = "Ask Dr. Weller about it." + suffix
    assert get_tagged_entities(tagger, text) == [
        ("person", name) for name in ("Weller", "weller", "Weller")
    ]
    assert tagger.tag(pa.array([text, suffix, suffix.lower()]))[1:] == [[], []]


@pytest.mark.parametrize(
    "skips, tolerance", [([3, -1, -1, -1, -1], 1e-3), ([3, 4, -1, -1, -1], 0.02)]
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(skips, tolerance):
    rng = np.random.default_rng(0)
    model = SkipChainModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)) * 0.7)
    graph = Graph(np.arange(5)[None], np.array([[1, 2, -1, 4, -1], skips]))
    exact = np.zeros((5, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        score = model.unary[range(5), labels].sum()
        for edge_type, (src, dst) in enumerate(map(graph.edges, range(2))):
            score += model.pairwise[edge_type, labels[src], labels[dst]].sum()
        exact[range(5), labels] += np.exp(score)
    assert model.marginals(graph) == pytest.approx(
        exact / exact[0].sum(), abs=tolerance
    )


def test_masking_replaces_only_pii_spans(spark, tagger):
    expected_by_input = {
        "😀 Mail jo@mail.test or +1 (555) 010-9999.": "😀 Mail [EMAIL] or [PHONE].",
        "from 10.0.0.1@mail.test on": "from [EMAIL] on",
        "Dear Nora Weller,\nCard number: 4111111111111112": "Dear [PERSON],\nCard number: [CARD]",
        "Version 2.0 is out. See the Annex.": "Version 2.0 is out. See the Annex.",
        "": "",
        None: None,
    }
    docs_df = with_clashing_columns(documents(spark, enumerate(expected_by_input)))
    masked_df = pii.mask_personal_data(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert_rows(
        masked_df.select("doc_id", "text"), enumerate(expected_by_input.values())
    )


def test_finds_no_pii_in_sample_documents_without_digits_or_emails(
    spark, sample_corpus
):
    docs_df = queries.read_table(spark, sample_corpus)
    tagged_df = pii.find_personal_data(docs_df, pii.fit_tagger(docs_df))
    assert tagged_df.filter("size(spans) > 0 AND text NOT RLIKE '[0-9@]'").isEmpty()
