"""Tests for upsert tables, persisted watermarks and the shared working directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from leadtrail.session import Scratch, get_shared_folder, materialize_to_parquet
from leadtrail.sources.catalog import DIM_CAMPAIGN, RAW_PRODUCTS
from leadtrail.sources.ledger import LoadLedger, Watermark
from leadtrail.sources.upserts import UpsertTable
from tests.builders import at, create_dataframe, product
from tests.comparison import assert_rows


def campaigns(spark, *pairs):
    return create_dataframe(
        spark, DIM_CAMPAIGN, [dict(zip(DIM_CAMPAIGN.columns, pair)) for pair in pairs]
    )


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), DIM_CAMPAIGN, ["campaign_id"], snapshot_every=3
    )
    table.create(campaigns(spark, ("a", "0"), ("a", "0"), ("b", "0"), (None, "0")))
    return table


def test_upserts_and_deletes_apply_to_all_rows_of_a_key(spark, table):
    table.write(1, campaigns(spark, ("a", "1"), (None, "1"), ("c", "1")))
    changes_df = campaigns(spark, ("c", "gone"), ("b", "gone"), (None, "2"))
    table.write(2, changes_df, deleted=changes_df.source == "gone")

    assert_rows(table.read(), [("a", "1"), (None, "2")])
    assert_rows(table.read(before=2), [("a", "1"), ("b", "0"), ("c", "1"), (None, "1")])


def test_uncommitted_load_is_not_visible(spark, table):
    table.write(1, campaigns(spark, ("b", "1")))
    next(Path(table.path).glob("changes-*/_COMMITTED")).unlink()
    assert table.last_load() == 0
    assert_rows(table.read().filter("campaign_id = 'b'"), [("b", "0")])


def test_snapshots_supersede_older_directories(spark, table):
    for load_number in (1, 2, 3, 3, 4):
        table.write(
            load_number,
            campaigns(spark, ("a", str(load_number)), (f"new{load_number}", "")),
        )
    assert len(table.superseded()) == 4
    for folder in table.superseded():
        shutil.rmtree(folder)
    assert table.read().count() == 7
    assert_rows(table.read(before=4).filter("campaign_id = 'a'"), [("a", "3")])


def test_only_latest_or_next_load_can_be_written(spark, table):
    for load_number in (1, 2, 2):
        table.write(load_number, campaigns(spark))
    for load_number in (1, 4):
        with pytest.raises(ValueError, match="is at load 2"):
            table.write(load_number, campaigns(spark))


def test_create_fails_if_table_exists(spark, table):
    with pytest.raises(FileExistsError):
        table.create(campaigns(spark))


def test_interrupted_load_is_retried_with_original_bounds(spark, tmp_path):
    ledger = LoadLedger(spark, str(tmp_path))
    applied_loads = []
    monday = Watermark(at("2025-04-07"), 10)
    friday = Watermark(at("2025-04-11 00:00:00.000001"))
    with pytest.raises(ZeroDivisionError):
        ledger.advance(friday, lambda load: 1 / 0)
    assert ledger.watermark() == Watermark()

    for watermark in (monday, monday, friday):
        ledger.advance(watermark, applied_loads.append)
    merged_watermark = Watermark(friday.loaded_at, 10)
    assert [(load.number, load.after, load.until) for load in applied_loads] == [
        (1, Watermark(), friday),
        (2, friday, merged_watermark),
    ]
    assert LoadLedger(spark, str(tmp_path)).watermark() == merged_watermark


def test_append_rejects_unpartitioned_table(spark, tmp_path):
    df = create_dataframe(
        spark, RAW_PRODUCTS, [product("2025-01-01", "C1", "card opened")]
    )
    df.write.parquet(RAW_PRODUCTS.path(str(tmp_path)))
    with pytest.raises(ValueError, match="not partitioned"):
        RAW_PRODUCTS.append(df, str(tmp_path), "later")


def test_cluster_requires_configured_shared_directory():
    def mock_cluster_session(**conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    warehouse_key = "spark.sql.warehouse.dir"
    assert get_shared_folder(
        mock_cluster_session(**{warehouse_key: "hdfs:///tables"})
    ).startswith("hdfs:///tables/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(**{warehouse_key: "file:/tables"}))


def test_scratch_cleanup_removes_only_scratch_tables(spark):
    materialized_df = materialize_to_parquet(spark.range(3))
    with Scratch() as scratch:
        files = [
            Path(urlparse(file).path)
            for file in scratch.store(materialized_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert (
        files
        and not any(file.exists() for file in files)
        and materialized_df.count() == 3
    )
