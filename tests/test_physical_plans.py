"""Check physical plans for performance problems that small inputs would not reveal."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from leadtrail.functions.skew import MIN_SHARE_SETTING
from leadtrail.plans import adoption, attribution, mart, quality, reports
from leadtrail.session import measured
from leadtrail.sources.catalog import RAW_CUSTOMERS, RAW_PRODUCTS
from leadtrail.sources.upserts import UpsertTable


@pytest.fixture(scope="module")
def explain(spark, sample):
    """Return a function that gets a query's physical plan with no hot keys or auto-broadcasts."""
    session = spark.newSession()
    session.conf.set(MIN_SHARE_SETTING, "0.5")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda plan: get_physical_plan(plan(session, sample))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan, scans, shuffles",
    [
        (mart.first_touch, 1, 1),
        (mart.product_milestones, 1, 1),
        (quality.cards_without_account, 1, 1),
        (reports.kpi_overview, 3, 5),
        (attribution.click_impression_match, 1, 1),
        (attribution.marketing_sessions, 1, 2),
        (attribution.last_touch_attribution, 2, 2),
        (attribution.multi_touch_attribution, 2, 3),
        (attribution.conversion_paths, 2, 2),
        (adoption.application_outcomes, 1, 2),
    ],
)
def test_scans_and_shuffles_stay_within_budget(explain, plan, scans, shuffles):
    physical_plan = explain(plan)
    assert physical_plan.count("FileScan") <= scans
    assert len(re.findall(r"\bExchange ", physical_plan)) <= shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", physical_plan)


def test_hot_key_rows_are_read_from_events_only_once(spark, sample):
    physical_plan = get_physical_plan(attribution.click_impression_match(spark, sample))
    assert (
        "Union" in physical_plan
        and len(re.findall(r"FileScan parquet \[[^]]*event_type", physical_plan)) == 1
    )


def test_first_touch_pushes_down_lead_filter_and_prunes_columns(explain):
    physical_plan = explain(mart.first_touch)
    assert "EqualTo(event_type,lead)" in physical_plan
    read_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", physical_plan)[1]
    )
    assert read_columns == [
        "event_ts",
        "customer_id",
        "campaign_id",
        "channel",
        "event_type",
    ]


def test_follow_up_leads_applies_limit_before_shuffle(explain):
    assert re.search(
        "WindowGroupLimit .* 50, Partial", explain(adoption.follow_up_leads)
    )


def test_small_load_does_not_shuffle_stored_table(spark, sample, tmp_path):
    customers = RAW_CUSTOMERS.read(spark, sample).dropDuplicates(["customer_id"])
    table = UpsertTable(spark, str(tmp_path), RAW_CUSTOMERS, ["customer_id"])
    table.create(customers)
    table.write(1, customers.limit(3))
    # Until it is materialized, the planner estimates this as far too large to broadcast.
    keys_df = (
        spark.range(5_000_000)
        .selectExpr("'CUST0000' || id % 9 AS customer_id")
        .distinct()
    )
    assert "SortMergeJoin" in get_physical_plan(table.read(only=keys_df))
    with measured(keys_df):
        assert "SortMergeJoin" not in get_physical_plan(table.read(only=keys_df))


def test_single_key_lookup_reads_one_bucket_file(spark, sample, tmp_path):
    customers = RAW_CUSTOMERS.read(spark, sample).dropDuplicates(["customer_id"])
    table = UpsertTable(
        spark, str(tmp_path), RAW_CUSTOMERS, ["customer_id"], bucketed=True
    )
    table.create(customers)
    files = list(tmp_path.rglob("part-*.parquet"))
    for file in files:
        # Corrupt the files that lack the key, so that opening any of them fails the test.
        if "CUST00003" not in pq.ParquetFile(file).read()["customer_id"].to_pylist():
            file.write_bytes(b"not Parquet")
    key_df = spark.sql("SELECT 'CUST00003' AS customer_id")
    assert len(files) == 8 and table.read(only=key_df).count() == 1


def test_date_range_read_prunes_partitions(spark, awkward, tmp_path):
    RAW_PRODUCTS.write(RAW_PRODUCTS.read(spark, awkward), str(tmp_path))
    single_day_df = RAW_PRODUCTS.read_days(
        spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 1)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*event_date", get_physical_plan(single_day_df)
    )
