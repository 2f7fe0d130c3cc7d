"""Jobs that write events must not scan them more often than necessary."""

import json
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow.parquet as pq
import pytest

from leadtrail.jobs import append, erasure, mart, warehouse
from leadtrail.session import ROWS_PER_TASK_SETTING
from leadtrail.sources.catalog import DIM_CUSTOMER, RAW_MARKETING, RAW_TABLES, read_raw
from leadtrail.sources.tables import MissingValueError
from tests.builders import arrow, customer, create_dataframe, store, touch
from tests.comparison import assert_rows, collect_sorted_tuples
from tests.test_task_sizes import (
    EVENTS,
    PER_TASK,
    assert_events_written_by_small_tasks,
    made_up_touch,
)

# Synthetic events: an exact duplicate, a null customer ID and a null timestamp.
EDGE_CASE_TOUCHES = [
    *[touch("2025-01-01", "A", "lead", cost=1)] * 2,
    touch("2025-01-02", None, "click"),
    {**touch("2025-01-03", "B", "click"), "event_ts": None},
]


def write_events(folder, **tables):
    """Write events in small row groups that all contain leads, so each scan reads every row once."""
    touches = [
        made_up_touch(n) | ({} if n % 5 else {"event_type": "lead"})
        for n in range(EVENTS)
    ]
    root = store(folder, raw_customers=[customer("C1"), customer("C5")], **tables)
    pq.write_table(
        arrow(RAW_MARKETING, touches), RAW_MARKETING.path(root), row_group_size=100
    )
    return root


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_events(tmp_path_factory.mktemp("sources"))


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session without the library's SQL defaults that splits events across many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_SETTING, str(PER_TASK))
    return session


def collect_task_metrics(spark, action):
    """Run ``action`` and return its task metrics, captured in a temporary Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_scan_passes(spark, action):
    """Return the number of rows read by ``action`` as a rounded multiple of the event count."""
    rows_read = sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )
    return round(rows_read / EVENTS)


def contents_by_file(root):
    """Return the relative directory and rows, in stored order, of each marketing event file."""
    table_dir = Path(RAW_MARKETING.path(root))
    return sorted(
        (
            file.parent.relative_to(table_dir),
            str(pq.ParquetFile(file).read().to_pylist()),
        )
        for file in table_dir.rglob("part-*.parquet")
    )


def test_warehouse_write_and_mart_build_each_scan_events_twice(plain, data, tmp_path):
    def run():
        row_counts = [table.row_count(plain, data) for table in RAW_TABLES]
        warehouse.write_warehouse(
            read_raw(plain, data), str(tmp_path), f"{tmp_path}/mart", row_counts
        )

    original_conf = plain.conf.getAll
    assert count_scan_passes(plain, run) == 4
    assert_events_written_by_small_tasks(tmp_path, EVENTS)
    assert plain.conf.getAll == original_conf


@pytest.mark.parametrize("touches", [[], EDGE_CASE_TOUCHES], ids=["empty", "odd"])
def test_all_rows_are_written_and_counted_despite_low_row_estimate(
    plain, tmp_path, touches
):
    df = create_dataframe(plain, RAW_MARKETING, touches)
    root = str(tmp_path)
    RAW_MARKETING.expecting(1).write(df, root)
    RAW_MARKETING.expecting(0).append(df, root, "later")
    assert_rows(RAW_MARKETING.read(plain, root), collect_sorted_tuples(df) * 2)
    assert RAW_MARKETING.row_count(plain, root) == 2 * len(touches)


def test_staged_mart_is_not_published_if_raw_lacks_required_values(plain, tmp_path):
    source_dir = store(
        tmp_path / "in",
        raw_customers=[customer("A")],
        raw_marketing_events=EDGE_CASE_TOUCHES,
    )
    raw_dir, mart_dir, staging_dir = (
        str(tmp_path / name) for name in ("raw", "mart", "staged")
    )
    DIM_CUSTOMER.write(
        create_dataframe(plain, DIM_CUSTOMER, [customer("earlier")]), mart_dir
    )
    mart.build_mart_from_raw(read_raw(plain, source_dir), staging_dir)
    with pytest.raises(MissingValueError, match="1 in event_ts, 1 in customer_id"):
        warehouse.write_warehouse(
            read_raw(plain, source_dir), raw_dir, mart_dir, staged_mart=staging_dir
        )
    assert_rows(
        DIM_CUSTOMER.read(plain, mart_dir).select("customer_id"), [("earlier",)]
    )


def test_erasure_scans_events_six_times(plain, tmp_path):
    """One scan finds hot keys, two write retained rows, one copies to standby, two build the mart."""
    raw_dir = write_events(tmp_path / "raw")
    customer_ids = plain.sql("SELECT 'C1' AS customer_id")
    assert (
        count_scan_passes(
            plain,
            lambda: erasure.erase_customers(
                plain, customer_ids, raw_dir, str(tmp_path)
            ),
        )
        == 6
    )
    assert_events_written_by_small_tasks(Path(raw_dir), EVENTS - 6)
    assert contents_by_file(f"{raw_dir}/_standby") == contents_by_file(raw_dir)


@pytest.mark.parametrize("touches", [[], EDGE_CASE_TOUCHES], ids=["empty", "odd"])
def test_standby_refresh_avoids_shuffle_and_drops_stale_loads(plain, tmp_path, touches):
    root = str(tmp_path)
    stale_df = create_dataframe(
        plain, RAW_MARKETING, [touch("2024-01-01", "gone", "lead")]
    )
    RAW_MARKETING.append(stale_df, root, "earlier")
    RAW_MARKETING.write(create_dataframe(plain, RAW_MARKETING, touches), root)
    task_metrics = collect_task_metrics(
        plain, lambda: RAW_MARKETING.renew_standby(plain, root)
    )
    assert not any(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    ) == len(touches)
    assert contents_by_file(f"{root}/_standby") == contents_by_file(root)


def test_compaction_scans_events_twice(plain, data, tmp_path):
    """One scan computes the range partition boundaries, and one writes the rows."""
    assert (
        count_scan_passes(
            plain, lambda: append.compact_events(plain, data, str(tmp_path))
        )
        == 2
    )
    assert_events_written_by_small_tasks(tmp_path, EVENTS)


def test_compaction_rejects_nulls_and_preserves_duplicates_and_empty_tables(
    plain, tmp_path
):
    root = str(tmp_path / "raw")
    invalid_dir = store(tmp_path / "odd", raw_marketing_events=EDGE_CASE_TOUCHES)
    with pytest.raises(MissingValueError, match="1 in event_ts, 1 in customer_id"):
        append.compact_events(plain, invalid_dir, root)
    duplicates_dir = store(
        tmp_path / "repeats", raw_marketing_events=EDGE_CASE_TOUCHES[:2]
    )
    append.compact_events(plain, duplicates_dir, root)
    summary = append.summarize_appends(plain, root).drop("event_date")
    assert_rows(summary, [(RAW_MARKETING.name, 2, 0, 2, 2)])
