"""Tests for safe overwrites, erasure, SQL access and persisted reports across RAW and the mart."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadtrail.jobs import erasure, warehouse
from leadtrail.operators.reports import NO_FILTER, View
from leadtrail.plans import incremental, reports, load_equivalent_sql
from leadtrail.sources.catalog import (
    DIM_CUSTOMER,
    MART_TABLES,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_TABLES,
    read_raw,
)
from leadtrail.sources.files import Folder
from leadtrail.sources.tables import table_path
from tests.awkward import generate_edge_case_tables
from tests.builders import customer, create_dataframe, product, store, touch
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    sql_records,
    collect_sorted_tuples,
)
from tests.failures import stopping_after


def rows_of(spark, table, customer_ids):
    if table is RAW_PRODUCTS:
        return create_dataframe(
            spark,
            table,
            [product("2025-01-01", cid, "card opened") for cid in customer_ids],
        )
    return create_dataframe(spark, RAW_CUSTOMERS, map(customer, customer_ids))


def read_customer_ids(spark, table, root):
    return "".join(
        cid
        for (cid,) in collect_sorted_tuples(
            table.read(spark, root).select("customer_id")
        )
    )


@pytest.mark.parametrize(
    "table", [RAW_CUSTOMERS, RAW_PRODUCTS, DIM_CUSTOMER], ids=lambda t: t.name
)
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, table):
    root, id_col = str(tmp_path), F.col("customer_id")
    table.write(rows_of(spark, table, "AB"), root)
    failing_col = F.when(id_col == "Z", F.raise_error("stopped on purpose")).otherwise(
        id_col
    )
    failing_df = (
        rows_of(spark, table, "XYZ").checkpoint().withColumn("customer_id", failing_col)
    )
    with pytest.raises(Exception, match="on purpose"):
        table.write(failing_df, root)
    assert read_customer_ids(spark, table, root) == "AB"
    table.write(rows_of(spark, table, "C"), root)
    assert read_customer_ids(spark, table, root) == "C"


@pytest.mark.parametrize("renames, found", [(1, "A"), (2, "B")])
def test_failure_between_renames_leaves_one_complete_version(
    spark, tmp_path, renames, found
):
    root = str(tmp_path)
    RAW_PRODUCTS.write(rows_of(spark, RAW_PRODUCTS, "A"), root)
    with stopping_after(Folder, "move_to", call=renames):
        RAW_PRODUCTS.write(rows_of(spark, RAW_PRODUCTS, "B"), root)
    assert read_customer_ids(spark, RAW_PRODUCTS, root) == found
    RAW_PRODUCTS.append(rows_of(spark, RAW_PRODUCTS, "C"), root, "later")
    assert read_customer_ids(spark, RAW_PRODUCTS, root) == found + "C"


def test_retried_erasure_matches_rebuild_and_purges_erased_ids(
    spark, awkward, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    changes = sorted(
        tables["customer_changes"], key=lambda x: (x["changed_at"], x["change_id"])
    )
    latest_changes = {
        row["customer_id"]: (row["op"], row["merged_into"]) for row in changes
    }
    erased_ids = {
        cid for cid, change in latest_changes.items() if change == ("delete", None)
    }
    retained_rows = {
        table.name: [
            row for row in tables[table.name] if row["customer_id"] not in erased_ids
        ]
        for table in RAW_TABLES
    }
    retained_dir = store(tmp_path / "remaining", **retained_rows)
    target_dir = str(tmp_path / "target")

    with stopping_after(erasure, "build_mart"):
        incremental.erase_deleted_customers(spark, awkward, target_dir)
    report_df = incremental.erase_deleted_customers(spark, awkward, target_dir)

    expected = []
    for table in (*RAW_TABLES, *MART_TABLES):
        sql = load_equivalent_sql(table.name)
        layer = "raw" if table in RAW_TABLES else "mart"
        assert_matches_sql(
            table.read(spark, f"{target_dir}/{layer}"), retained_dir, sql
        )
        rows_after = sql_records(retained_dir, sql)
        values = {name: [row[name] for row in rows_after] for name in table.columns}
        measures = [values.get("leads"), values.get("cost", values.get("amount"))]
        customer_count = (
            len(set(values["customer_id"])) if "customer_id" in values else None
        )
        counts = len(sql_records(awkward, sql)), len(rows_after), customer_count
        expected.append(
            (table.name, *counts, *(x and sum(filter(None, x)) for x in measures))
        )
    assert_rows(report_df, expected)
    for file in Path(target_dir).rglob("part-*.parquet"):
        file_data = pq.ParquetFile(file).read().to_pydict()
        assert erased_ids and erased_ids.isdisjoint(file_data.get("customer_id", []))


def test_sql_prunes_date_partitions_and_reads_rebuilt_tables(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    mart_dir = str(tmp_path / "mart")
    sql = """
        SELECT customer_id, (SELECT count(*) FROM mart.dim_date) FROM raw.raw_marketing_events
        WHERE event_date = :day
    """
    for customer_ids, expected in (("", []), ("AB", [("B", 2)]), ("XYZ", [("Y", 3)])):
        events = [
            touch(f"2025-01-0{n} 23:59", cid, "lead")
            for n, cid in enumerate(customer_ids, 1)
        ]
        source_dir = store(
            tmp_path / f"source{customer_ids}", raw_marketing_events=events
        )
        warehouse.write_warehouse(read_raw(spark, source_dir), raw_dir, mart_dir)
        result_df = warehouse.run_sql(
            spark, sql, mart_dir, raw_dir, {"day": date(2025, 1, 2)}
        )
        assert_rows(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*event_date", plan)


def test_unfiltered_persisted_reports_match_equivalent_sql(spark, awkward, tmp_path):
    summary_df = reports.dashboard_view_reports(
        spark, awkward, str(tmp_path), NO_FILTER
    )
    assert summary_df.count() == 12
    for name, row_count, _ in collect_sorted_tuples(summary_df):
        report_df = spark.read.parquet(table_path(str(tmp_path), name))
        assert report_df.count() == row_count > 0
        if load_equivalent_sql(name):
            assert_matches_sql(report_df, awkward, load_equivalent_sql(name))


def test_dashboard_filter_selects_customers_by_first_lead(spark, tmp_path):
    """Only A matches: B's first lead is too early, C's is on another channel, and D has no lead."""
    leads = [touch("2025-01-10", cid, "lead", cost=1) for cid in "AB"]
    leads += [touch("2025-01-01", "B", "lead", cost=4)]
    leads += [touch("2025-01-10", "C", "lead", channel="app")]
    stages = {"account opened": None, "card opened": None, "loan approved": 100}
    source_dir = store(
        tmp_path / "data",
        raw_customers=[customer(cid) for cid in "ABCD"],
        raw_marketing_events=leads,
        raw_product_events=[
            product("2025-02-01", cid, *stage)
            for cid in "ABCD"
            for stage in stages.items()
        ],
    )
    dashboard_filter = View(["CMP01"], ["web"], date(2025, 1, 5), date(2025, 1, 10))
    summary_df = reports.dashboard_view_reports(
        spark, source_dir, str(tmp_path / "reports"), dashboard_filter
    )
    assert dict(collect_sorted_tuples(summary_df.select("report", "total"))) == {
        "kpi_overview": 1,
        "conversion_rates": 8,
        "campaign_performance": 1,
        "channel_performance": 1,
        "funnel_by_segment": 3,
        "mix_adjusted_channel_rates": 1,
        "cohort_conversion_curve": 4,
        "stage_durations": 2,
        "time_to_account_survival": 1,
        "credit_volume_by_campaign": 100,
        "weekly_campaign_trend": 6,
        "campaign_spend_anomalies": 0,
    }
