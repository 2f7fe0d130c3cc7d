"""Rebuild the star schema from RAW and refresh its downstream serving table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import ACTIVITY_MEASURES, sum_columns
from leadtrail.operators import dimensions, facts, funnel, reports
from leadtrail.session import run_concurrently, checkpoint_dataframe, sized_for
from leadtrail.sources import catalog
from leadtrail.sources.catalog import MART_TABLES, RawTables
from leadtrail.sources.tables import replace_table

DASHBOARD_TABLE = "dashboard"


def build_mart(
    spark: SparkSession, raw_root: str, mart_root: str, row_count: int | None = None
) -> None:
    """Rebuild all eight mart tables. If interrupted, rerun to complete the mart.

    Raises ``MissingValueError`` before replacing any table if a required RAW column has a null.
    Pass ``row_count`` (exact or an upper bound) to size the tasks without counting RAW.
    """
    build_mart_from_raw(
        catalog.read_validated_raw(spark, raw_root), mart_root, row_count
    )


def build_mart_from_raw(
    raw: RawTables, mart_root: str, row_count: int | None = None
) -> None:
    """Build the mart like :func:`build_mart`, from RAW DataFrames that need not be stored."""
    spark = raw.customers.sparkSession
    builders = (_build_funnel, build_marketing_tables, _build_small_dimensions)
    with sized_for(spark, *raw, row_count=row_count):
        run_concurrently(
            spark, [partial(builder, raw, mart_root) for builder in builders]
        )


def build_marketing_tables(raw: RawTables, mart_root: str) -> None:
    """Rebuild the daily marketing fact and its three dimensions from a single scan of the events."""
    grain = "campaign_id", "channel"
    daily_by_source = checkpoint_dataframe(
        facts.daily_activity(raw.marketing, *grain, "source")
    )
    daily_totals = daily_by_source.groupBy("event_date", *grain).agg(
        *sum_columns(ACTIVITY_MEASURES)
    )
    dim_date = dimensions.build_date_dimension(
        daily_by_source.select("event_date"),
        raw.products.select(utc_date("event_ts")),
        raw.customers.select("created_date"),
    )
    outputs = (
        (catalog.FACT_MARKETING_DAILY, facts.with_marketing_keys(daily_totals)),
        (catalog.DIM_CAMPAIGN, dimensions.dim_campaign(daily_by_source)),
        (catalog.DIM_CHANNEL, dimensions.dim_channel(daily_by_source)),
        (catalog.DIM_DATE, dim_date),
    )
    write_tasks = [partial(table.write, df, mart_root) for table, df in outputs]
    run_concurrently(daily_by_source.sparkSession, write_tasks)


def describe_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """Return each mart table's row count and, where available, total leads and opened accounts."""
    measures_by_table = {
        catalog.FACT_MARKETING_DAILY.name: sum_columns(["leads"]),
        catalog.FACT_FUNNEL_CUSTOMER.name: funnel.stage_counts(),
        catalog.FUNNEL_KPIS_DAILY.name: sum_columns(["leads", "accounts_opened"]),
    }
    return union_by_name(
        table.read(spark, mart_root).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *measures_by_table.get(table.name, []),
        )
        for table in MART_TABLES
    ).select("table_name", "row_count", "leads", "accounts_opened")


def refresh_dashboard(spark: SparkSession, mart_root: str) -> DataFrame:
    """Rebuild the serving table from the stored cohort table and return it."""
    kpis = catalog.FUNNEL_KPIS_DAILY.read(spark, mart_root)
    return replace_table(reports.dashboard(kpis), mart_root, DASHBOARD_TABLE)


def _build_funnel(raw: RawTables, mart_root: str) -> None:
    fact = catalog.FACT_FUNNEL_CUSTOMER.replace(
        funnel.fact_funnel_customer(*raw), mart_root
    )
    catalog.FUNNEL_KPIS_DAILY.write(funnel.funnel_kpis_daily(fact), mart_root)


def _build_small_dimensions(raw: RawTables, mart_root: str) -> None:
    catalog.DIM_CUSTOMER.write(dimensions.dim_customer(raw.customers), mart_root)
    catalog.DIM_PRODUCT.write(dimensions.dim_product(raw.products), mart_root)
