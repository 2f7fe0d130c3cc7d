"""Sorts and windows must scale task count with row count, even with few shuffle partitions."""

import pyarrow.parquet as pq
import pytest

from leadtrail.jobs import append, erasure, warehouse
from leadtrail.jobs.funnel import Funnel
from leadtrail.operators import engagement, journeys
from leadtrail.plans import reports
from leadtrail.session import ROWS_PER_TASK_SETTING, with_settings
from leadtrail.sources.catalog import (
    MARKETING_FEED,
    RAW_MARKETING,
    RAW_PRODUCTS,
    read,
    read_raw,
)
from leadtrail.sources.feeds import union_with_feed
from leadtrail.sources.ledger import get_high_watermark
from tests.builders import customer, feed_record, product, store, touch
from tests.comparison import assert_rows, collect_sorted_tuples
from tests.test_skew import largest_shuffle_partition

EVENTS, PER_TASK = 6000, 500
CUSTOMER_COUNT = 3000


def made_up_touch(number):
    """Build a synthetic event for minute ``number``. Every other event uses a hot customer ID."""
    event_time = (
        f"2025-02-{1 + number // 1440:02}T{number // 60 % 24:02}:{number % 60:02}"
    )
    customer_id = f"C{number % 1000}" if number % 2 else "hot"
    event_type = "impression" if number % 3 else "click"
    campaign = f"CMP{number // 120}"
    return touch(event_time, customer_id, event_type, campaign, source=f"s{number % 7}")


def write_sources(directory):
    touches = list(map(made_up_touch, range(EVENTS)))
    return store(
        directory,
        raw_customers=[customer("C1"), customer("C3")],
        raw_marketing_events=touches,
        raw_product_events=[product("2025-02-03", "C3", "account opened")],
        new_marketing_events=[
            feed_record(n, "2025-03-01", x) for n, x in enumerate(touches)
        ],
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("sources"))


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with AQE disabled and too few shuffle partitions for the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_SETTING, str(PER_TASK))
    return session


@pytest.fixture(scope="module")
def adaptive(spark):
    """Return a session like ``narrow``, but with Spark's default AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_SETTING, str(PER_TASK))
    return session


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write synthetic customers, each with a lead, an account, and an earlier lead in the feed."""
    customer_ids = [f"C{number}" for number in range(CUSTOMER_COUNT)]
    late_leads = [touch("2025-02-01", cid, "lead", "CMP02") for cid in customer_ids]
    return store(
        tmp_path_factory.mktemp("crowd"),
        raw_customers=map(customer, customer_ids),
        raw_marketing_events=[touch("2025-02-02", cid, "lead") for cid in customer_ids],
        raw_product_events=[
            product("2025-02-03", cid, "account opened") for cid in customer_ids
        ],
        new_marketing_events=[
            feed_record(n, "2025-03-01", x) for n, x in enumerate(late_leads)
        ],
    )


def assert_events_written_by_small_tasks(root, expected_count):
    assert_folder_written_by_small_tasks(
        root / f"{RAW_MARKETING.name}.parquet", expected_count
    )


def assert_folder_written_by_small_tasks(directory, expected_count):
    rows_by_task = {}
    for file in directory.rglob("part-*.parquet"):
        task_id = file.name.split("-")[1]
        rows_by_task[task_id] = (
            rows_by_task.get(task_id, 0) + pq.read_metadata(file).num_rows
        )
    assert sum(rows_by_task.values()) == expected_count
    assert max(rows_by_task.values()) < 2 * PER_TASK


def assert_same_rows_from_small_tasks(operator, *input_dfs):
    with with_settings(input_dfs[0].sparkSession, {ROWS_PER_TASK_SETTING: str(EVENTS)}):
        expected = collect_sorted_tuples(operator(*input_dfs))
    result_df = operator(*input_dfs)
    assert_rows(result_df, expected)
    assert largest_shuffle_partition(result_df) < 2 * PER_TASK


def test_erasure_rewrites_events_and_standby_copy_in_small_tasks(narrow, tmp_path):
    raw_dir = tmp_path / "raw"
    ids_df = narrow.sql("SELECT 'C1' AS customer_id")
    erasure.erase_customers(
        narrow, ids_df, write_sources(raw_dir), str(tmp_path / "mart")
    )
    assert_events_written_by_small_tasks(raw_dir, EVENTS - 6)
    assert_events_written_by_small_tasks(raw_dir / "_standby", EVENTS - 6)


@pytest.mark.parametrize("who", ["true", "customer_id != 'hot'"])
def test_click_matching_uses_small_tasks(narrow, data, who):
    touches_df = RAW_MARKETING.read(narrow, data).filter(who)
    assert_same_rows_from_small_tasks(engagement.click_impression_match, touches_df)


def test_overwrite_with_derived_rows_uses_small_tasks(narrow, data, tmp_path):
    events_df = union_with_feed(*read(narrow, data, RAW_MARKETING, MARKETING_FEED))
    RAW_MARKETING.write(events_df, str(tmp_path))
    assert_events_written_by_small_tasks(tmp_path, 2 * EVENTS)


def test_journey_steps_use_small_tasks(narrow, data):
    input_dfs = read(narrow, data, RAW_MARKETING, RAW_PRODUCTS)
    assert_same_rows_from_small_tasks(
        lambda *dfs: journeys.build_journey_steps(*dfs, "source"), *input_dfs
    )


def test_event_compaction_uses_small_tasks(narrow, data, tmp_path):
    append.compact_events(narrow, data, str(tmp_path))
    assert_events_written_by_small_tasks(tmp_path, EVENTS)


def test_sessionization_uses_small_tasks(narrow, data):
    touches_df = RAW_MARKETING.read(narrow, data)
    assert_same_rows_from_small_tasks(engagement.marketing_sessions, touches_df)


def test_warehouse_write_uses_small_tasks(narrow, data, tmp_path):
    warehouse.write_warehouse(
        read_raw(narrow, data), str(tmp_path), str(tmp_path / "mart")
    )
    assert_events_written_by_small_tasks(tmp_path, EVENTS)


def test_warehouse_rebuild_funnel_join_uses_small_tasks(adaptive, crowd, tmp_path):
    warehouse.write_warehouse(
        read_raw(adaptive, crowd), str(tmp_path / "raw"), str(tmp_path)
    )
    assert_folder_written_by_small_tasks(
        tmp_path / "fact_funnel_customer.parquet", CUSTOMER_COUNT
    )


def test_conversion_paths_use_small_tasks(narrow, data):
    input_dfs = read(narrow, data, RAW_MARKETING, RAW_PRODUCTS)
    assert_same_rows_from_small_tasks(journeys.conversion_paths, *input_dfs)


def test_funnel_initial_load_merge_and_publish_use_small_tasks(
    adaptive, crowd, tmp_path
):
    funnel = Funnel(adaptive, str(tmp_path))
    funnel.start_from(read_raw(adaptive, crowd))
    funnel.catch_up(crowd, get_high_watermark(MARKETING_FEED.read(adaptive, crowd)))
    funnel.publish(str(tmp_path))
    for suffix in ("/snapshot-000000000", "/changes-000000001", ".parquet"):
        assert_folder_written_by_small_tasks(
            tmp_path / f"fact_funnel_customer{suffix}", CUSTOMER_COUNT
        )
    assert_rows(
        funnel.read().groupBy("first_campaign_id").count(), [("CMP02", CUSTOMER_COUNT)]
    )


def test_sql_report_uses_small_tasks(adaptive, crowd, monkeypatch):
    partition_id_sql = """
        SELECT spark_partition_id() AS task
        FROM (SELECT DISTINCT event_date, customer_id FROM raw.raw_marketing_events)
        WHERE event_date BETWEEN :first_day AND :last_day
    """
    monkeypatch.setattr(reports, "ACTIVITY_BY_FIRST_CAMPAIGN", partition_id_sql)
    rows_by_task = dict(
        collect_sorted_tuples(
            reports.catalog_sql_report(adaptive, crowd).groupBy("task").count()
        )
    )
    assert sum(rows_by_task.values()) == CUSTOMER_COUNT
    assert max(rows_by_task.values()) < 2 * PER_TASK
