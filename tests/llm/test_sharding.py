"""Sharding must respect weights, limit data movement on rebalance and assign contiguous slots."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leadtrail.llm import queries
from leadtrail.llm.sharding import (
    Shard,
    build_balanced_tree,
    moves,
    place,
    with_slots,
    write_shards,
)
from tests.comparison import assert_rows, records, collect_sorted_tuples
from tests.llm.corpora import documents, read_stored_rows, with_clashing_columns

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(ROW_COUNT).toDF("doc_id")


def test_manifest_lists_every_row_once(spark, corpus):
    rows = records(queries.shard_manifest(spark, corpus))
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in read_stored_rows(corpus)
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    slots_by_shard = defaultdict(list)
    shard_by_doc_id = {}
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        assert (
            shard_by_doc_id.setdefault(row["doc_id"], row["shard"])
            == row["shard"]
            in range(16)
        )
        assert row["grown_shard"] in (row["shard"], 16)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(ids):
    tree = [Shard("a", "r", 0, 1), Shard("a", "r", 1, 2), Shard("a", "s", 2, 3)]
    tree += [Shard("b", "r", 3, 4), Shard("b", "r", 4, 0)]
    shares = {
        shard: n / ROW_COUNT
        for shard, n in collect_sorted_tuples(place(ids, tree).groupBy("shard").count())
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.2, 2: 0.3, 3: 0.4}, abs=0.01)


def test_adding_a_region_moves_only_its_share_of_rows(ids):
    move_counts_df = (
        moves(ids, build_balanced_tree(16), build_balanced_tree(17))
        .groupBy("new_shard")
        .count()
    )
    assert dict(collect_sorted_tuples(move_counts_df)) == pytest.approx(
        {16: ROW_COUNT / 17}, rel=0.1
    )


def test_rows_move_only_into_subtrees_with_increased_weight(ids):
    tree = build_balanced_tree(16)
    reweighted_tree = [replace(tree[0], weight=3), *tree[1:]]
    shard_moves = collect_sorted_tuples(
        moves(ids, tree, reweighted_tree).select("old_shard", "new_shard").distinct()
    )
    assert shard_moves
    for old, new in shard_moves:
        assert old >= 8 > new or old >= 4 > new or new == 0


def test_slots_are_independent_of_partitioning_and_unique_for_duplicate_rows(
    spark, ids
):
    sharded_df = place(
        ids.union(spark.range(250_000).select(F.lit(7))), build_balanced_tree(4)
    )
    numbered_df = with_slots(sharded_df, 4)
    sizes_df = numbered_df.groupBy("shard").agg(
        F.count("*"), F.count_distinct("slot"), F.max("slot") + 1
    )
    assert all(a == b == c for _, a, b, c in collect_sorted_tuples(sizes_df))
    assert numbered_df.count() == ROW_COUNT + 250_000
    assert numbered_df.exceptAll(with_slots(sharded_df.repartition(3), 4)).isEmpty()


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(40)] + [
        (None, None),
        (1, "text 1"),
    ]
    write_shards(
        with_clashing_columns(documents(spark, rows)),
        build_balanced_tree(3),
        f"{tmp_path}/out",
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text"), rows)
    assert len(list(tmp_path.glob("out/region=*/rack=*/shard=*"))) == 3


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "r", 0, -1)], build_balanced_tree(1) * 2]
)
def test_rejects_invalid_trees(ids, tree):
    with pytest.raises(ValueError):
        place(ids, tree)
