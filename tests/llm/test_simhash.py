"""SimHash fingerprints and connected components must match a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from leadtrail.llm import queries
from leadtrail.llm.hamming import (
    build_bucket_masks,
    find_spanning_edges,
    find_candidate_tile_pairs,
)
from leadtrail.llm.simhash import find_connected_components, drop_near_duplicates
from tests.comparison import assert_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    split_words,
    read_stored_rows,
    with_clashing_columns,
)


def fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def get_component_min_ids(rows, radius):
    """Return the minimum ID in the connected component of each (ID, fingerprint) row."""
    components = []
    for value in {value for _, value in rows}:
        adjacent = [
            c
            for c in components
            if any((value ^ other).bit_count() <= radius for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {value}.union(*adjacent)
        ]
    min_id_by_fingerprint = {}
    for component in components:
        ids = [
            doc_id
            for doc_id, value in rows
            if value in component and doc_id is not None
        ]
        min_id_by_fingerprint |= dict.fromkeys(component, min(ids, default=None))
    return [min_id_by_fingerprint[value] for _, value in rows]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows = [(doc_id, fingerprint(text)) for doc_id, text in read_stored_rows(corpus)]
    min_ids = get_component_min_ids(rows, 4)
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for (doc_id, value), min_id in zip(rows, min_ids)
    ]
    assert_rows(queries.near_duplicate_groups(spark, corpus), expected)


@pytest.mark.parametrize("tile_size, shelf_size", [(7, 10_000), (5, 20)])
def test_tiling_and_bucketing_preserve_connected_components(
    spark, tile_size, shelf_size
):
    rng, values = random.Random(1), [0, 2**64 - 1]
    while len(values) < 600:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        values.append(
            rng.choice([*values[-3:] * 4, rng.getrandbits(64)]) ^ flipped_bits
        )
    signed = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(600), "fingerprint": signed})
    )
    components_df = find_connected_components(
        fingerprints_df, 4, tile_size, shelf_size
    ).select("doc_id", "component_id")
    assert_rows(
        components_df, enumerate(get_component_min_ids(list(enumerate(values)), 4))
    )


@pytest.mark.parametrize("shelves", [0, 3, 100, 10**5, 10**7])
@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_fingerprints_within_radius_match_under_at_least_one_mask(shelves, radius):
    masks = build_bucket_masks(shelves, radius)
    rng = random.Random(0)
    num_bits = max(max(masks).bit_length(), radius)
    assert num_bits <= 64
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(num_bits), radius))
        assert any(not flipped_bits & mask for mask in masks)


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    tiles_df = spark.sql("VALUES (30, 1), (30, 2), (34, 3), (35, 4) t(cell, tile)")
    expected = [(1, 1), (1, 2), (2, 2), (1, 3), (2, 3), (3, 3), (3, 4), (4, 4)]
    assert_rows(find_candidate_tile_pairs(tiles_df, 4), expected)


def test_dense_component_yields_only_spanning_tree_edges():
    values = np.array(sorted({1 << a | 1 << b for a in range(60) for b in range(60)}))
    nodes, roots = find_spanning_edges(values, values, 4)
    assert nodes.tolist() == values[1:].tolist() and set(roots) == {1}


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other_text),
    ]
    rows += [(8, ""), (7, None), (None, "alone"), (None, "alone")]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text + " more"), (3, other_text), (7, None), (None, "alone")]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
