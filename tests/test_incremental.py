"""Incremental jobs must match a full rebuild regardless of batching, replays or interruptions."""

from datetime import date

import pytest

from leadtrail.jobs import append, dimensions
from leadtrail.jobs.erasure import erase_customers
from leadtrail.jobs.funnel import Funnel, FunnelWithCohorts
from leadtrail.jobs.marketing_daily import (
    MarketingDaily,
    backfill_marketing_daily,
    partition_marketing_daily,
)
from leadtrail.jobs.refresh import incremental_refresh
from leadtrail.plans import load_equivalent_sql
from leadtrail.sources import catalog
from leadtrail.sources.catalog import RAW_CUSTOMERS, RAW_MARKETING, read_raw
from leadtrail.sources.ledger import Watermark
from leadtrail.sources.tables import EventTable, MissingValueError
from leadtrail.sources.upserts import UpsertTable
from tests.builders import (
    at,
    change,
    customer,
    feed_record,
    create_dataframe,
    product,
    store,
    touch,
)
from tests.comparison import assert_matches_sql, assert_rows, get_file_mtimes
from tests.failures import stopping_after

FIRST_LOAD = Watermark(at("2025-04-01"), 1)
SECOND_LOAD = Watermark(at("2025-04-02"), 9)

# The feeds contain an earlier lead for A, two identical events, a redelivery and a late insert for N.
TABLES = {
    "raw_customers": [customer("A"), customer("A"), customer("B")],
    "raw_marketing_events": [
        touch("2025-03-10", "A", "lead", "CMP01"),
        touch("2025-03-20", "B", "lead", "CMP01"),
    ],
    "raw_product_events": [
        product("2025-03-15", "A", "account opened"),
        product("2025-03-16", "N", "account opened"),
    ],
    "new_marketing_events": [
        feed_record(1, "2025-04-01", touch("2025-03-20", "B", "click", cost=1)),
        feed_record(2, "2025-04-01", touch("2025-03-20", "B", "click", cost=1)),
        feed_record(1, "2025-04-02", touch("2025-03-20", "B", "click", cost=50)),
        feed_record(
            3, "2025-04-02", touch("2025-02-01", "A", "lead", "CMP02", source="email")
        ),
    ],
    "customer_changes": [change(9, "2025-04-02", "insert", "N")],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return store(tmp_path_factory.mktemp("data"), **TABLES)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stored")


def test_append_recovers_from_failure_without_rewriting_files(spark, data, root):
    append.compact_events(spark, data, root)
    initial_mtimes = get_file_mtimes(root)
    with stopping_after(EventTable, "append", call=2):
        append.append_new_events(spark, data, root, FIRST_LOAD)
    for watermark in (SECOND_LOAD, FIRST_LOAD, SECOND_LOAD):
        append.append_new_events(spark, data, root, watermark)

    assert initial_mtimes.items() <= get_file_mtimes(root).items()
    assert_rows(
        RAW_MARKETING.read(spark, root).select("event_type", "cost"),
        [("lead", None)] * 3 + [("click", 1)] * 2,
    )


def test_append_resumes_after_compaction(spark, data, root, tmp_path):
    compacted_dir = str(tmp_path / "compacted")
    append.compact_events(spark, data, root)
    append.append_new_events(spark, data, root, FIRST_LOAD)
    append.compact_events(spark, root, compacted_dir)
    append.append_new_events(spark, data, compacted_dir, SECOND_LOAD)
    assert_rows(
        RAW_MARKETING.read_dated(spark, compacted_dir).groupBy("load_id").count(),
        [("initial", 4), ("feed-000000002", 1)],
    )


def test_redelivery_is_skipped_after_the_feed_has_dropped_the_original(
    spark, data, root, tmp_path
):
    trimmed_feed_dir = store(
        tmp_path / "feed", new_marketing_events=TABLES["new_marketing_events"][2:3]
    )
    fact = MarketingDaily(spark, root)
    fact.catch_up(data, FIRST_LOAD)
    fact.catch_up(trimmed_feed_dir, SECOND_LOAD)
    assert_rows(fact.read(), [("20250320", "CMP01", "ch_web", 0, 2, 0, 2, "inserted")])


@pytest.mark.parametrize("column", ["record_id", "loaded_at", "channel"])
def test_null_in_required_feed_column_fails_load(spark, root, tmp_path, column):
    record = {**TABLES["new_marketing_events"][0], column: None}
    fact = MarketingDaily(spark, root)
    with pytest.raises(MissingValueError, match=column):
        fact.catch_up(
            store(tmp_path / "feed", new_marketing_events=[record]), FIRST_LOAD
        )
    assert not fact.table.exists() and fact.ledger.watermark() == Watermark()


def test_funnel_merge_writes_only_changed_customers(spark, data, root):
    funnel = Funnel(spark, root)
    funnel.start_from(read_raw(spark, data))
    funnel.catch_up(data, SECOND_LOAD)

    changes_df = spark.read.parquet(f"{funnel.customers.path}/changes-000000001")
    assert_rows(changes_df.select("customer_id"), [("A",), ("N",)])
    assert_rows(
        funnel.read().select(
            "customer_id", "first_campaign_id", "account_opened_date_id"
        ),
        [
            *[("A", "CMP02", "20250315")] * 2,
            ("B", "CMP01", None),
            ("N", None, "20250316"),
        ],
    )


def test_earlier_lead_reassigns_customer_cohort_exactly_once(spark, data, root):
    funnel = FunnelWithCohorts(spark, root)
    events_only_watermark = Watermark(SECOND_LOAD.loaded_at)
    funnel.start_from(read_raw(spark, data))
    with stopping_after(UpsertTable, "write"):
        funnel.catch_up(data, events_only_watermark)
    for _ in range(2):
        funnel.catch_up(data, events_only_watermark)

    columns = "date_id", "campaign_id", "leads", "accounts_opened"
    assert_rows(
        funnel.read_kpis().select(*columns),
        [("20250201", "CMP02", 2, 2), ("20250320", "CMP01", 1, 0)],
    )
    assert_rows(
        funnel.log.read().select(*columns, "action"),
        [
            ("20250201", "CMP02", 2, 2, "insert"),
            ("20250310", "CMP01", -2, -2, "delete"),
        ],
    )


def test_stale_change_does_not_overwrite_newer_change(spark, root):
    newer = [
        change(1, "2025-04-05", "delete", "A"),
        change(2, "2025-04-05", "update", "B"),
    ]
    older = [
        change(n, "2025-04-01", "update", x, segment="old")
        for n, x in enumerate("ABC", 3)
    ]
    dimension = dimensions.CustomerDimension(spark, root)
    dimension.start_from(
        create_dataframe(spark, RAW_CUSTOMERS, TABLES["raw_customers"])
    )
    for changes in (newer, older, newer):
        dimension.merge(create_dataframe(spark, catalog.CUSTOMER_CHANGES, changes))
    assert_rows(
        dimension.read().select("customer_id", "segment"), [("B", "mass"), ("C", "old")]
    )


@pytest.fixture(scope="module")
def stragglers(tmp_path_factory):
    """Write ``TABLES`` plus late-arriving rows: a change below the watermark and an event at it."""
    lead = feed_record(0, "2025-04-02", touch("2025-01-01", "N", "lead", "CMP03"))
    late_feeds = {
        "customer_changes": [
            *TABLES["customer_changes"],
            change(5, "2025-04-01", "delete", "B"),
        ],
        "new_marketing_events": [*TABLES["new_marketing_events"], lead],
    }
    return store(tmp_path_factory.mktemp("stragglers"), **TABLES | late_feeds)


def test_late_arriving_rows_behind_watermark_are_merged(spark, data, stragglers, root):
    dimension = dimensions.CustomerDimension(spark, root)
    funnel = Funnel(spark, root)
    dimension.start_from(RAW_CUSTOMERS.read(spark, data))
    funnel.start_from(read_raw(spark, data))
    for job, query in (
        (dimension, "upsert_dim_customer"),
        (funnel, "merge_funnel_customer"),
    ):
        for feed_dir in (data, stragglers, stragglers):
            job.catch_up(feed_dir, SECOND_LOAD)
        assert job.ledger.last_load().number == 2
        assert_rows(job.read().select("customer_id"), [("A",), ("A",), ("N",)])
        assert_matches_sql(job.read(), stragglers, load_equivalent_sql(query))


def test_refresh_merges_late_arriving_rows_and_writes_only_changes(
    spark, data, stragglers, root
):
    raw_dir, state_dir, mart_dir = dirs = [
        f"{root}/{subdir}" for subdir in ("raw", "state", "mart")
    ]
    append.compact_events(spark, data, raw_dir)
    RAW_CUSTOMERS.write(RAW_CUSTOMERS.read(spark, data), raw_dir)
    incremental_refresh(spark, data, *dirs)
    initial_mtimes = get_file_mtimes(catalog.DIM_CUSTOMER.path(mart_dir))
    incremental_refresh(spark, stragglers, *dirs)

    assert (
        0
        < len(initial_mtimes.items() & get_file_mtimes(mart_dir).items())
        < len(initial_mtimes)
    )
    assert RAW_MARKETING.read(spark, raw_dir).count() == 6
    assert_rows(catalog.DIM_CUSTOMER.read(spark, mart_dir).select("customer_id"), "AAN")
    fact_df = catalog.FACT_FUNNEL_CUSTOMER.read(spark, mart_dir)
    assert_matches_sql(
        fact_df, stragglers, load_equivalent_sql("merge_funnel_customer")
    )

    mtimes_before_rerun = get_file_mtimes(root)
    incremental_refresh(spark, stragglers, *dirs)
    assert get_file_mtimes(root) == mtimes_before_rerun


def test_refresh_does_not_restore_erased_customers(spark, data, stragglers, root):
    """Erase B, who has one lead in RAW and two clicks in the feed, then load N's late lead."""
    raw_dir, state_dir, mart_dir = dirs = [
        f"{root}/{subdir}" for subdir in ("raw", "state", "mart")
    ]
    append.compact_events(spark, data, raw_dir)
    RAW_CUSTOMERS.write(RAW_CUSTOMERS.read(spark, data), raw_dir)
    incremental_refresh(spark, data, *dirs)
    erase_customers(
        spark,
        create_dataframe(spark, RAW_CUSTOMERS, [customer("B")]),
        raw_dir,
        mart_dir,
    )
    with pytest.raises(ValueError, match="erased customers"):
        incremental_refresh(spark, stragglers, *dirs)
    incremental_refresh(spark, stragglers, raw_dir, f"{state_dir}-2", mart_dir)

    assert_rows(RAW_MARKETING.read(spark, raw_dir).select("customer_id"), "AAN")
    for table in (catalog.DIM_CUSTOMER, catalog.FACT_FUNNEL_CUSTOMER):
        assert_rows(table.read(spark, mart_dir).select("customer_id"), "AAN")
    daily_df = catalog.FACT_MARKETING_DAILY.read(spark, mart_dir).select(
        "date_id", "clicks", "leads"
    )
    assert_rows(daily_df, [("20250101", 0, 1), ("20250201", 0, 1), ("20250310", 0, 1)])

    mtimes_before_rerun = get_file_mtimes(root)
    incremental_refresh(spark, stragglers, raw_dir, f"{state_dir}-2", mart_dir)
    assert get_file_mtimes(root) == mtimes_before_rerun


def test_dimension_merge_is_insert_only(spark, data, root):
    dimensions.build_dimensions(spark, data, root)
    initial_mtimes = get_file_mtimes(root)
    for watermark in (FIRST_LOAD, SECOND_LOAD, SECOND_LOAD):
        dimensions.merge_dimensions(spark, data, root, watermark)

    assert initial_mtimes.items() <= get_file_mtimes(root).items()
    assert_rows(
        catalog.DIM_CAMPAIGN.read(spark, root), [("CMP01", "meta"), ("CMP02", "email")]
    )
    assert_rows(
        catalog.DIM_DATE.read(spark, root).filter("month = 2"),
        [("20250201", date(2025, 2, 1), 2, 2025, 4)],
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, data, root):
    partition_marketing_daily(spark, data, root)
    out_of_range_mtimes = get_file_mtimes(
        f"{catalog.FACT_MARKETING_DAILY.path(root)}/date_id=20250310"
    )
    for _ in range(2):
        backfill_marketing_daily(
            spark, data, root, date(2025, 3, 11), date(2025, 3, 20), data
        )

    assert (
        out_of_range_mtimes
        and out_of_range_mtimes.items() <= get_file_mtimes(root).items()
    )
    fact_df = catalog.FACT_MARKETING_DAILY.read(spark, root)
    assert_rows(
        fact_df.select("date_id", "clicks", "leads"),
        [("20250310", 0, 1), ("20250320", 2, 1)],
    )


def test_backfill_skips_feed_records_already_in_raw(spark, data, root):
    append.compact_events(spark, data, root)
    append.append_new_events(spark, data, root, FIRST_LOAD)
    backfill_marketing_daily(
        spark, root, root, date(2025, 1, 1), date(2025, 3, 31), data
    )
    fact_df = catalog.FACT_MARKETING_DAILY.read(spark, root)
    assert_rows(fact_df.groupBy().sum("clicks", "leads", "cost"), [(2, 3, 2)])


def test_backfill_clears_partition_with_no_source_events(spark, data, empty, root):
    partition_marketing_daily(spark, data, root)
    backfill_marketing_daily(spark, empty, root, date(2025, 3, 1), date(2025, 3, 15))
    assert_rows(
        catalog.FACT_MARKETING_DAILY.read(spark, root).select("date_id"),
        [("20250320",)],
    )


def test_resumed_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    raw_dir, state_dir, mart_dir = (
        str(tmp_path / subdir) for subdir in ("raw", "state", "mart")
    )
    append.compact_events(spark, awkward, raw_dir)
    RAW_CUSTOMERS.write(RAW_CUSTOMERS.read(spark, awkward), raw_dir)
    midpoint_watermark = Watermark(at("2025-01-10"), 200)
    with stopping_after(UpsertTable, "write", call=3):
        incremental_refresh(
            spark, awkward, raw_dir, state_dir, mart_dir, midpoint_watermark
        )
    incremental_refresh(spark, awkward, raw_dir, state_dir, mart_dir)

    expected = {
        catalog.DIM_CUSTOMER: load_equivalent_sql("upsert_dim_customer"),
        catalog.FACT_FUNNEL_CUSTOMER: load_equivalent_sql("merge_funnel_customer"),
        catalog.FACT_MARKETING_DAILY: (
            f"SELECT * EXCLUDE (status) FROM ({load_equivalent_sql('merge_marketing_daily')})"
        ),
    }
    second_mart_dir = str(tmp_path / "second mart")
    incremental_refresh(
        spark, awkward, raw_dir, str(tmp_path / "second state"), second_mart_dir
    )
    for table, sql in expected.items():
        assert_matches_sql(table.read(spark, mart_dir), awkward, sql)
        assert_matches_sql(table.read(spark, second_mart_dir), awkward, sql)
    for table in catalog.RAW_TABLES:
        table.write(table.empty(spark), raw_dir)
    with pytest.raises(ValueError, match="was replaced"):
        incremental_refresh(spark, awkward, raw_dir, state_dir, mart_dir)
