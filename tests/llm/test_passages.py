"""Reported passages must be valid matches, and no verbatim passage may remain in two documents."""

import functools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from leadtrail.llm import chaining, queries
from leadtrail.llm import passages as finder
from leadtrail.llm.chaining import (
    align_chain,
    score_chains,
    find_collinear_chains,
    edit_distance,
)
from leadtrail.llm.passages import MatchConfig, _pairs, find_passages, remove_passages
from leadtrail.llm.seeds import _pack_seeds
from leadtrail.llm.workers import map_groups
from leadtrail.session import Scratch, with_settings
from tests.comparison import assert_rows, records
from tests.llm.corpora import (
    documents,
    generate_text,
    split_words,
    read_stored_rows,
    with_clashing_columns,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=9)
RANGE_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "edits",
)


def levenshtein(a, b):
    offsets = np.arange(len(b) + 1)
    row, b_items = offsets, np.array(b, object)
    for item in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_items != item))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def assert_sound_and_complete(rows, passages):
    texts = defaultdict(list)
    removed_positions = defaultdict(set)
    for doc_id, text in set(rows):
        texts[doc_id].append(split_words(text))
    for match in passages:
        removed_positions[match["doc_id"], match["text_hash"] % 2**64].update(
            range(match["start"], match["end"])
        )
        assert match["end"] - match["start"] >= 50 and match["identity"] >= 0.8
        doc_spans = [
            words[match["start"] : match["end"]] for words in texts[match["doc_id"]]
        ]
        sources = texts[match["source_doc_id"]]
        source_spans = [
            words[match["source_start"] : match["source_end"]] for words in sources
        ]
        assert any(
            a == b or levenshtein(a, b) <= match["edits"]
            for a in doc_spans
            for b in source_spans
        )

    doc_by_window = {}
    for doc_id, text in set(rows):
        doc_key, words = (
            doc_id,
            xxh64_intdigest((text or "").encode(), 42),
        ), split_words(text)
        for pos in range(len(words) - 49):
            if removed_positions[doc_key].isdisjoint(range(pos, pos + 50)):
                assert (
                    doc_by_window.setdefault(
                        hash(tuple(words[pos : pos + 50])), doc_key
                    )
                    == doc_key
                )


def test_passages_are_sound_and_complete(spark, corpus):
    matches = records(queries.repeated_passages(spark, corpus))
    assert_sound_and_complete(read_stored_rows(corpus), matches)


def test_finds_passages_composed_of_common_phrases(spark):
    rng = random.Random(2)
    phrases = [generate_text(seed, 30) for seed in range(4)]
    phrase_boundaries = [f"{a[-80:]} {b[:79]}" for a in phrases for b in phrases]
    texts = [
        f"{generate_text(100 + i, 30)} {part} {generate_text(200 + i, 30)}"
        for i, part in enumerate(phrases + phrase_boundaries)
    ]
    texts += [" ".join(rng.choices(phrases, k=2)) for _ in range(40)]
    texts += ["spam " * 300, "ham " + "spam " * 200]
    rows = list(enumerate(texts))
    assert_sound_and_complete(rows, records(find_passages(documents(spark, rows))))


def test_finds_repeated_word_runs_with_bounded_row_count(spark):
    rng = random.Random(4)
    patterns = ["a ", "b ", "c d ", "e f g ", generate_text(1, 9) + " "]
    texts = [
        "".join(pattern * rng.randint(3, 40) for pattern in rng.choices(patterns, k=4))
        for _ in range(60)
    ]
    rows = list(enumerate([*texts, "spam " * 5000, "spam " * 5001]))
    matches = records(find_passages(documents(spark, rows)))
    assert_sound_and_complete(rows, matches)
    assert sum(row["doc_id"] == 61 for row in matches) <= 101


def test_verbatim_and_edited_passages_have_exact_boundaries(spark):
    shared = generate_text(1, 120).split()
    edited = [
        *shared[:30],
        "added",
        *shared[30:60],
        "changed",
        *shared[61:90],
        *shared[91:],
    ]
    garbled = [word if pos % 3 else "noise" for pos, word in enumerate(shared)]
    bodies = [shared, shared, edited, shared[20:70], shared[20:69], garbled]
    texts = [
        " ".join([generate_text(10 + n, 10 * n), *x, generate_text(20 + n, 40)])
        for n, x in enumerate(bodies)
    ]
    matches_df = find_passages(documents(spark, enumerate(texts))).select(
        *RANGE_COLUMNS
    )
    assert_rows(
        matches_df,
        [
            (1, 0, 10, 130, 0, 120, 0),
            (2, 0, 20, 140, 0, 120, 3),
            (3, 0, 30, 80, 20, 70, 0),
        ],
    )


def test_finds_all_short_passages_with_frequent_edits(spark):
    rows, expected = [], []
    for doc_id in range(0, 120, 2):
        edit_interval = 6 + doc_id // 2 % 3
        shared = generate_text(doc_id, 9 * edit_interval - 1).split()
        # The edits are synthetic.
        edited = [
            word if (pos + 1) % edit_interval else "changed"
            for pos, word in enumerate(shared)
        ]
        rows += [(doc_id, " ".join(shared)), (doc_id + 1, " ".join(edited))]
        expected.append((doc_id + 1, doc_id, 0, len(shared), 0, len(shared), 8))
    assert_rows(find_passages(documents(spark, rows)).select(*RANGE_COLUMNS), expected)


@pytest.mark.parametrize("copies", [1, 20])
def test_finds_edited_passage_when_all_seeds_occur_in_earlier_documents(spark, copies):
    shared = generate_text(1, 80).split()
    # The edit is synthetic.
    edited = [*shared[:40], "changed", *shared[41:]]
    phrases = [
        " ".join(x[pos : pos + 35])
        for x in (shared, edited)
        for pos in range(0, 46, 15)
    ]
    texts = [
        f"{phrase} u{n} {generate_text(100 + n, 60)}"
        for n, phrase in enumerate(phrases * copies)
    ]
    rows = [*enumerate(texts), (1000, " ".join(shared)), (1001, " ".join(edited))]
    matches_df = find_passages(documents(spark, rows)).select(*RANGE_COLUMNS)
    assert_rows(matches_df, [(1001, 1000, 0, 80, 0, 80, 1)])


@pytest.mark.parametrize("seed_at", [5, 70])
@pytest.mark.parametrize("changed", [3, 7])
def test_single_seed_is_extended_across_adjacent_edits(seed_at, changed):
    source = list(range(80))
    words = [*source[:38], *[-1] * changed, *source[38 + changed :]]
    alignments = align_chain(words, source, [(seed_at, seed_at)], 50, 0.8)
    assert list(alignments) == [(0, 80, 0, 80, changed)]


def test_passage_shared_by_all_documents_yields_one_row_per_duplicate(spark):
    shared = generate_text(0, 60)
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 20)} u{n} {shared}") for n in range(1, 1501)]
    )
    matches_df = find_passages(docs_df).select(*RANGE_COLUMNS[:4])
    assert_rows(matches_df, [(doc_id, 1, 21, 81) for doc_id in range(2, 1501)])


def test_repetition_within_a_document_triggers_no_candidate_lookups(spark, monkeypatch):
    lookup_counts, original_store = [], Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        if "pairs" in stored_df.columns:
            lookup_counts.append(
                sum(len(row.rare) + len(row.pairs) for row in stored_df.collect())
            )
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    # Each synthetic text repeats a single phrase.
    docs_df = documents(
        spark, [(doc_id, f"{generate_text(doc_id, 30)} " * 40) for doc_id in range(3)]
    )
    assert find_passages(docs_df).isEmpty()
    assert lookup_counts == [0]


@pytest.mark.parametrize("pages", [60, 300])
def test_shared_header_and_footer_do_not_cause_all_pairs_comparison(
    spark, monkeypatch, pages
):
    chain_counts, original_align = [], finder._align

    def align_spy(chains_df, *args):
        chain_counts.append(chains_df.count())
        return original_align(chains_df, *args)

    monkeypatch.setattr(finder, "_align", align_spy)
    rows = [
        (
            n,
            f"{generate_text(1, 13)} {generate_text(10 + n, 30)} {generate_text(2, 13)}",
        )
        for n in range(pages)
    ]
    # The synthetic edits leave no matching seed between the header and the footer.
    words = rows[-1][1].split()
    edited = [
        "changed" if pos in range(13, 44, 5) else word for pos, word in enumerate(words)
    ]
    matches_df = find_passages(
        documents(spark, [*rows, (pages, " ".join(edited))])
    ).select(*RANGE_COLUMNS)
    assert_rows(matches_df, [(pages, pages - 1, 0, 56, 0, 56, 7)])
    assert sum(chain_counts) < 2 * pages


def test_ranked_piece_count_does_not_grow_with_boilerplate_page_count(
    spark, monkeypatch
):
    ranked_counts = []
    original_join = finder.lookup_join

    def join_spy(df, lookup_df, *args, on):
        if on == ["piece"] and "count" in lookup_df.columns:
            ranked_counts.append(df.count())
        return original_join(df, lookup_df, *args, on=on)

    def make_page(body):
        return " ".join([generate_text(1, 13), *body, generate_text(2, 13)])

    monkeypatch.setattr(finder, "lookup_join", join_spy)
    for num_pages in (60, 300):
        # Build synthetic bodies, then append an edited copy of the last one.
        bodies = [
            [f"p{doc_id}w{pos}" for pos in range(31)] for doc_id in range(num_pages)
        ]
        bodies.append(
            [word if pos % 5 else "changed" for pos, word in enumerate(bodies[-1])]
        )
        matches_df = find_passages(
            documents(spark, enumerate(map(make_page, bodies)))
        ).select(*RANGE_COLUMNS)
        assert_rows(matches_df, [(num_pages, num_pages - 1, 0, 57, 0, 57, 7)])
    assert 0 < ranked_counts[0] == ranked_counts[1] < 2 * 57


@pytest.mark.parametrize("hot_chains", [0, 100])
def test_alignment_shuffles_texts_once(spark, hot_chains):
    packed = np.arange(60, dtype=np.int32).tobytes()
    doc_pairs = [(doc, 0 if doc <= hot_chains else doc - 1) for doc in range(1, 200)]
    texts_df = spark.createDataFrame(
        [(doc, packed) for doc in range(200)], "doc long, words binary"
    )
    chains_df = spark.createDataFrame(
        [(*pair, [0], [0]) for pair in doc_pairs], finder._CHAINS_SCHEMA
    )
    with Scratch() as scratch, with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        alignments_df = finder._align(
            scratch.store(chains_df), scratch.store(texts_df), MatchConfig()
        )
        assert sorted(alignments_df.collect()) == [
            (*pair, 0, 60, 0, 60, 0, 1.0) for pair in doc_pairs
        ]
        plan = alignments_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "words" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(20, 0.7, 3)])
def test_probe_filtering_matches_exhaustive_candidate_search(
    spark, monkeypatch, matching
):
    def get_all_candidate_pairs(queries_df, sources_df, *_):
        candidates_df = sources_df.selectExpr("doc AS source")
        return queries_df.select("doc").crossJoin(candidates_df).filter("source < doc")

    rng = random.Random(6)
    header_words = matching.min_words // 3
    bodies = [generate_text(10 + seed, 2 * header_words) for seed in range(20)]
    for seed in range(100, 4100, 100):
        parts = [
            generate_text(seed + n, matching.seed_words - 1)
            for n in range(rng.randint(4, 12))
        ]
        # Synthetic edits surround each part, so the two bodies share no seed.
        edits = rng.choices(
            [(" old", " new"), (" old", ""), ("", " new")], k=len(parts) + 1
        )
        bodies += [
            " ".join(map("".join, zip(["", *parts], variant)))
            for variant in zip(*edits)
        ]
    rows = [
        (
            n,
            f"{generate_text(1, header_words)} {body} {generate_text(2, 2 * header_words)}",
        )
        for n, body in enumerate(bodies)
    ]
    matches = find_passages(documents(spark, rows), matching).collect()
    monkeypatch.setattr(finder, "_probed_partners", get_all_candidate_pairs)
    assert sorted(matches) == sorted(
        find_passages(documents(spark, rows), matching).collect()
    )
    monkeypatch.setattr(
        finder,
        "_probed_partners",
        lambda *args: get_all_candidate_pairs(*args).limit(0),
    )
    assert sorted(matches) != sorted(
        find_passages(documents(spark, rows), matching).collect()
    )


def test_seed_pair_positions_are_grouped_into_one_join_row():
    starts = list(range(0, 5000, 50))
    assert _pairs(starts, [x + 49 for x in starts], [7] * 100, MatchConfig()) == [
        (7, 7, starts)
    ]


def test_additional_seed_positions_share_one_row_across_buckets():
    words = np.arange(2000, dtype=np.int32).tobytes()
    texts = pa.record_batch({"doc": range(5), "size": [2000] * 5, "words": [words] * 5})
    bucket_ids = [
        bucket_id
        for batch in _pack_seeds(texts, 5, 50, 64)
        for bucket_id in batch["pile"].to_pylist()
    ]
    assert sorted(bucket_ids) == list(range(-1, 64))


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_group(batch):
        counts = pa.table(batch).group_by(["a", "b"]).aggregate([([], "count_all")])
        return counts.combine_chunks().to_batches()[0]

    df = (
        spark.range(150)
        .selectExpr("id % 3 AS a", "id % 5 AS b")
        .repartition(2, "a", "b")
    )
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        counts_df = map_groups(
            df, ["a", "b"], count_by_group, "a long, b long, count_all long"
        )
        assert_rows(counts_df, [(a, b, 10) for a in range(3) for b in range(5)])


@settings(max_examples=1000, deadline=None, database=None)
@given(st.integers(0, 10**6), st.sampled_from([0.5, 0.7, 0.8, 0.9]), st.integers(0, 10))
def test_pruning_does_not_change_alignment_extension(seed, identity, patience):
    rng = random.Random(seed)
    a = rng.choices(range(rng.choice([2, 5, 50])), k=rng.randint(0, 80))
    weights = [rng.randint(1, 30), 1, 1, 1]
    b = [
        x for word in a for x in rng.choices([[word], [], [-1], [word, -1]], weights)[0]
    ]
    pruned_result = chaining._extend_alignment(a, b, identity, patience)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(chaining, "_may_earn_edits", lambda *_: True)
        assert pruned_result == chaining._extend_alignment(a, b, identity, patience)


def test_removal_preserves_first_occurrence_and_all_other_text(spark):
    shared = generate_text(1, 60)
    rows = [
        (1, f"A {shared} z"),
        (2, f" Bé\t{shared}\n\nY 😀"),
        (3, shared),
        (3, shared),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (2, "same id")]))
    cleaned_df = remove_passages(docs_df, find_passages(docs_df))
    assert cleaned_df.columns == docs_df.columns
    expected = [rows[0], (2, " Bé\tY 😀"), (3, ""), (3, ""), (4, None), (2, "same id")]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(0, 60)), st.integers(1, 40))
def test_chain_scores_match_brute_force(y_by_x, gain):
    anchors = sorted(y_by_x.items())

    @functools.cache
    def get_best_score(x, y):
        predecessor_scores = [
            get_best_score(a, b) - (x - a) - (y - b)
            for a, b in anchors
            if a < x and b < y
        ]
        return gain + max([0, *predecessor_scores])

    assert score_chains(anchors, gain)[0] == [get_best_score(x, y) for x, y in anchors]
    assert (
        sorted(x for chain in find_collinear_chains(anchors, gain) for x in chain)
        == anchors
    )


@settings(max_examples=500, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 9))
def test_edit_distance_is_exact_up_to_its_limit(a, b, limit):
    assert edit_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)
