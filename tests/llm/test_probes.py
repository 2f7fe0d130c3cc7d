"""A passage's source must contain a probe, regardless of how the pieces are ranked."""

import random

import numpy as np
import pytest

from leadtrail.llm.chaining import align_chain, find_collinear_chains
from leadtrail.llm.passages import MatchConfig
from leadtrail.llm.probes import NO_SLOT, pieces_near, pieces_to_rank, rarest_probes


def has_probe(words, source, anchors, matching):
    """Return whether a shared piece is selected as a probe even if all others have zero cost."""
    xs, ys = zip(*anchors)
    radius = matching.reach + max(matching.window_edits.values())
    doc_pieces, slots = pieces_near(
        np.int32(words).tobytes(), [7] * len(xs), xs, radius
    )
    source_pieces, _ = pieces_near(
        np.int32(source).tobytes(), [7] * len(ys), ys, radius
    )
    is_shared = np.isin(doc_pieces, source_pieces) & (slots != NO_SLOT)
    columns = doc_pieces[is_shared], slots[is_shared], np.ones(is_shared.sum())
    return len(rarest_probes(*columns, xs, len(words), matching.window_edits)) > 0


@pytest.mark.parametrize("identity", [0.4, 0.7, 0.8, 0.95, 1.0])
@pytest.mark.parametrize("min_words", [9, 50])
def test_every_aligned_passage_contains_a_probe(min_words, identity):
    rng = random.Random(1)
    config = MatchConfig(min_words, identity)
    aligned_count = 0
    for _ in range(400):
        words = list(range(rng.randint(min_words, 4 * min_words)))
        source = []
        matched_positions = []
        edit_rate = rng.uniform(0.3, 1.5) * (1.01 - identity)
        for word in words:
            edits = [[], [-1], [word, -1]]
            replacement = (
                rng.choice(edits) if word and rng.random() < edit_rate else [word]
            )
            matched_positions += [(word, len(source))] * (word in replacement)
            source += replacement
        anchors = sorted(set(rng.choices(matched_positions, k=rng.randint(1, 4))))
        for chain in find_collinear_chains(anchors, config.reach):
            if list(align_chain(words, source, chain, min_words, identity)):
                aligned_count += 1
                assert has_probe(words, source, chain, config)
    assert aligned_count > 50


@pytest.mark.parametrize("lead", [0, 1])
def test_source_with_max_allowed_insertions_contains_a_probe(lead):
    words = list(range(-lead, 50))
    source = [
        x
        for word in range(50)
        for x in [word, 99][: 1 + (word in range(2 + lead, 48, 4))]
    ]
    chain = [(lead + word, source.index(word)) for word in (0, 25, 49)]
    assert list(align_chain(words, source, chain, 50, 0.8)) == [
        (lead, lead + 50, 0, 62, 12)
    ]
    assert has_probe(words, source, chain, MatchConfig())


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(20, 0.7), MatchConfig(9, 0.4)]
)
def test_pruning_pieces_before_ranking_does_not_change_probes(matching):
    rng = np.random.default_rng(1)
    edits = matching.window_edits
    nonempty_count = 0
    radius = matching.reach + max(edits.values())

    def select_probes(piece_slots, positions, size):
        rows = [
            (piece, slot, 1 + piece % 5)
            for piece, slots in piece_slots
            for slot in slots
        ]
        return (
            rarest_probes(*map(list, zip(*rows)), positions, size, edits).tolist()
            if rows
            else []
        )

    for size in rng.integers(matching.min_words, 8 * matching.min_words, 200):
        packed = rng.integers(
            rng.choice([3, 30, 3000]), size=size, dtype=np.int32
        ).tobytes()
        families, positions = zip(
            *sorted(rng.integers([2, size], size=(3, 2)).tolist())
        )
        pieces, slots = pieces_near(packed, families, positions, radius)
        unseen_pieces = pieces[pieces % 101 < rng.integers(102)]
        is_shared = (slots != NO_SLOT) & ~np.isin(pieces, unseen_pieces)
        expected = select_probes(
            zip(pieces[is_shared], slots[is_shared, None]), positions, size
        )
        piece_slots = pieces_to_rank(
            packed, families, positions, unseen_pieces, radius, edits
        )
        assert select_probes(piece_slots, positions, size) == expected
        nonempty_count += bool(expected)
    assert nonempty_count > 100


def test_shared_boilerplate_around_different_bodies_yields_no_probe():
    words = list(range(56))
    source = [*words[:13], *range(100, 130), *words[43:]]
    assert not has_probe(words, source, [(0, 0), (5, 5)], MatchConfig())
