"""Streaming jobs must handle late events and resume without data loss or duplicates."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from leadtrail.plans import streams
from leadtrail.sources.catalog import (
    MARKETING_FEED,
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
)
from leadtrail.sources.deliveries import CUSTOMER_DELIVERY, PRODUCT_DELIVERY
from leadtrail.sources.tables import EventTable
from leadtrail.sources.upserts import UpsertTable
from leadtrail.streaming.activity import ClickBurstStream, MarketingDailyStream
from leadtrail.streaming.funnel import FunnelCustomerStream, FunnelKpiStream
from leadtrail.streaming.ingest import drop_redeliveries, ingest_csv
from leadtrail.streaming.matching import AccountLeadMatchStream
from leadtrail.streaming.replay import replay
from leadtrail.streaming.runner import Inbox, RunOptions
from tests.builders import (
    arrow,
    at,
    customer,
    feed_record,
    create_dataframe,
    product,
    touch,
)
from tests.comparison import assert_rows, get_file_mtimes, collect_sorted_tuples
from tests.failures import stopping_after


def create_inbox(directory: Path) -> Inbox:
    directory.mkdir()
    return Inbox(str(directory), files_per_batch=1)


def write_to_inbox(inbox: Inbox, table, *rows: dict) -> Path:
    staging_path = Path(inbox.folder) / ".arriving"
    pq.write_table(arrow(table, rows), staging_path)
    return staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))


@pytest.fixture
def marketing(tmp_path):
    return create_inbox(tmp_path / "marketing")


@pytest.fixture
def products(tmp_path):
    return create_inbox(tmp_path / "products")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stored")


def test_daily_fact_resumes_and_processes_late_events_and_old_files(
    spark, marketing, root
):
    job = MarketingDailyStream(spark, root)
    click = touch("2010-01-01", "A", "click", cost=1)
    write_to_inbox(marketing, RAW_MARKETING, click, touch("2025-03-01", "A", "lead"))
    with stopping_after(UpsertTable, "write"):
        job.start(marketing).awaitTermination()
    os.utime(write_to_inbox(marketing, RAW_MARKETING, click), (1, 1))
    job.start(marketing).awaitTermination()

    fact_df = job.table.read().select("date_id", "clicks", "leads", "cost")
    assert_rows(fact_df, [("20100101", 2, 0, 2), ("20250301", 0, 1, 0)])
    assert spark.read.parquet(f"{job.table.path}/changes-000000002").count() == 1


def test_running_query_picks_up_new_files(spark, marketing, root):
    job = MarketingDailyStream(spark, root)
    query = job.start(marketing, RunOptions(every="200 milliseconds"))
    try:
        for lead_count in (1, 2):
            write_to_inbox(marketing, RAW_MARKETING, touch("2025-03-01", "A", "lead"))
            while job.table.last_load() < lead_count:
                query.processAllAvailable()
            assert_rows(job.table.read().select("leads"), [(lead_count,)])
    finally:
        query.stop()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, marketing, root
):
    write_to_inbox(marketing, RAW_MARKETING, touch("2025-03-01", "A", "lead"))
    original_conf = spark.conf.getAll
    query = MarketingDailyStream(spark, root).start(marketing, RunOptions(partitions=2))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in state.customMetrics and state.numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_late_click_completes_a_burst(spark, marketing, root):
    job = ClickBurstStream(spark, root, min_clicks=3)
    for times in (["10:00:00", "10:09:59", "10:10:00", "23:00:00"], ["10:04:00"]):
        assert job.table.read().isEmpty()
        write_to_inbox(
            marketing,
            RAW_MARKETING,
            *(touch(f"2025-03-01 {t}", "A", "click") for t in times),
        )
        job.start(marketing).awaitTermination()
    start = at("2025-03-01 10:00")
    assert_rows(
        job.table.read(), [("A", start, 3, 0, start, at("2025-03-01 10:09:59"))]
    )


def test_late_arriving_first_lead_updates_customer_and_cohort(
    spark, marketing, products, root
):
    customers_df = create_dataframe(
        spark, RAW_CUSTOMERS, [customer("A"), customer("A")]
    )
    customer_job = FunnelCustomerStream(customers_df, root)
    cohort_job = FunnelKpiStream(customers_df, f"{root}-cohorts")
    write_to_inbox(products, RAW_PRODUCTS, product("2025-03-20", "A", "account opened"))
    write_to_inbox(
        marketing,
        RAW_MARKETING,
        *(touch("2025-03-10", cid, "lead", "LATER") for cid in "AZ"),
    )
    for job in (customer_job, cohort_job):
        with stopping_after(UpsertTable, "write"):
            job.start(marketing, products).awaitTermination()
    write_to_inbox(
        marketing, RAW_MARKETING, touch("2024-11-01", "A", "lead", "EARLIER")
    )
    for job in (customer_job, cohort_job):
        job.start(marketing, products).awaitTermination()

    assert_rows(
        customer_job.table.read(),
        [("A", "20241101", "20250320", *[None] * 5, "EARLIER", "ch_web")],
    )
    assert_rows(
        cohort_job.funnel.read_kpis(),
        [("20241101", "EARLIER", "ch_web", 2, 2, *[0] * 5)],
    )


def test_match_is_updated_to_latest_eligible_lead(spark, marketing, products, root):
    job = AccountLeadMatchStream(spark, root)
    write_to_inbox(
        products, RAW_PRODUCTS, *[product("2025-03-16", "A", "account opened")] * 2
    )
    for lead_time, campaign, expected_campaign in [
        ("2025-02-28 23:59:59", "TOO EARLY", None),
        ("2025-03-01 00:00:00", "JUST IN TIME", "JUST IN TIME"),
        ("2025-03-16 00:00:00", "SAME INSTANT", "SAME INSTANT"),
        ("2025-03-10 00:00:00", "OLDER", "SAME INSTANT"),
    ]:
        write_to_inbox(
            marketing, RAW_MARKETING, touch(lead_time, "A", "lead", campaign)
        )
        job.start(marketing, products).awaitTermination()
        assert_rows(job.table.read().select("campaign_id"), [(expected_campaign,)])


def test_deduplication_keeps_earliest_delivery(spark, marketing, root):
    def make_record(record_id, day):
        return feed_record(
            record_id, f"2025-04-{day:02d}", touch("2010-01-01", "A", "click", cost=day)
        )

    for batch in (
        [make_record(1, 3), make_record(1, 1), make_record(1, 2), make_record(1, 1)],
        [make_record(1, 30), make_record(2, 30)],
    ):
        write_to_inbox(marketing, MARKETING_FEED, *batch)
        drop_redeliveries(spark, MARKETING_FEED, marketing, root).awaitTermination()
    assert_rows(
        MARKETING_FEED.read(spark, root).select("record_id", "cost"), [(1, 1), (2, 30)]
    )


def test_csv_files_are_ingested_exactly_once_across_restarts(spark, products, root):
    # The last line is deliberately truncated.
    csv_text = (
        ",".join(RAW_PRODUCTS.columns)
        + "\n2025-03-01 10:00:00,A,card,opened,\n2025-03-"
    )
    for filename in ("first [copy].csv", "sent again.csv"):
        (Path(products.folder) / filename).write_text(csv_text)
    with stopping_after(EventTable, "append"):
        ingest_csv(spark, PRODUCT_DELIVERY, products, root).awaitTermination()
    for _ in range(2):
        ingest_csv(spark, PRODUCT_DELIVERY, products, root).awaitTermination()

    assert RAW_PRODUCTS.read(spark, root).count() == 2
    quarantined_df = PRODUCT_DELIVERY.quarantine.read(spark, root)
    assert_rows(
        quarantined_df.select("line_no", "reason"), [(3, "wrong_field_count")] * 2
    )


def test_streaming_ingest_rejects_customer_table(spark, products, root):
    with pytest.raises(ValueError, match="replaced whole"):
        ingest_csv(spark, CUSTOMER_DELIVERY, products, root)


def test_replay_splits_single_file_into_multiple_batches(spark, awkward, root):
    job = MarketingDailyStream(spark, root)
    job.start(replay(spark, RAW_MARKETING, awkward, root, batches=4)).awaitTermination()
    assert job.table.last_load() == 4


@pytest.mark.parametrize(
    "query", [streams.stream_marketing_daily, streams.stream_drop_redeliveries]
)
def test_replay_into_same_target_is_idempotent(spark, awkward, root, query):
    first_run_rows = collect_sorted_tuples(query(spark, awkward, root))
    mtimes_before = get_file_mtimes(root)
    assert_rows(query(spark, awkward, root), first_run_rows)
    assert mtimes_before and get_file_mtimes(root) == mtimes_before


def test_matching_prunes_partitions_outside_match_window(
    spark, marketing, products, root
):
    job = AccountLeadMatchStream(spark, root)
    write_to_inbox(marketing, RAW_MARKETING, touch("2024-01-01", "A", "lead"))
    job.start(marketing, products).awaitTermination()
    (old_file,) = Path(root).glob("account_lead_events.parquet/*/*/part-*")
    old_file.write_bytes(b"not Parquet")
    write_to_inbox(products, RAW_PRODUCTS, product("2025-03-16", "A", "account opened"))
    job.start(marketing, products).awaitTermination()
    assert_rows(job.table.read().select("customer_id", "campaign_id"), [("A", None)])
