"""Plans for RAW table scans, CSV ingestion and CSV export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs import export, load, mart, refresh
from leadtrail.operators import delivery_audits
from leadtrail.session import run_concurrently, new_temp_path
from leadtrail.sources import deliveries
from leadtrail.sources.archives import read_bundles, restore_bundles
from leadtrail.sources.catalog import (
    RAW_CUSTOMERS,
    RAW_MARKETING,
    RAW_PRODUCTS,
    RAW_TABLES,
    read_raw,
)
from leadtrail.sources.deliveries import Delivery
from leadtrail.sources.files import child

EXPORTED_MART_TABLES = (
    "dim_campaign",
    "dim_channel",
    "dim_date",
    "fact_marketing_daily",
)


def raw_customers(spark: SparkSession, data: str) -> DataFrame:
    """Read customers with the declared schema. Fails if a required value is missing."""
    return RAW_CUSTOMERS.enforce_required(RAW_CUSTOMERS.read(spark, data))


def raw_marketing_events(spark: SparkSession, data: str) -> DataFrame:
    """Read marketing events with the declared schema. Fails if a required value is missing."""
    return RAW_MARKETING.enforce_required(RAW_MARKETING.read(spark, data))


def raw_product_events(spark: SparkSession, data: str) -> DataFrame:
    """Read product events with the declared schema. Fails if a required value is missing."""
    return RAW_PRODUCTS.enforce_required(RAW_PRODUCTS.read(spark, data))


def load_raw_customers(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Load the archived customer CSV files into RAW and return the stored table."""
    return RAW_CUSTOMERS.read(
        spark, _load(spark, deliveries.CUSTOMER_DELIVERY, data, target)
    )


def load_raw_marketing_events(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Load the archived marketing CSV files into a date-partitioned RAW table and return it."""
    raw_root = _load(spark, deliveries.MARKETING_DELIVERY, data, target)
    return RAW_MARKETING.read_dated(spark, raw_root).drop("load_id")


def load_raw_product_events(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Load the archived product CSV files into a date-partitioned RAW table and return it."""
    raw_root = _load(spark, deliveries.PRODUCT_DELIVERY, data, target)
    return RAW_PRODUCTS.read_dated(spark, raw_root).drop("load_id")


def csv_delivery_audit(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Report each archived CSV file's errors and whether a strict load would accept it."""
    return load.audit_deliveries(spark, data, target or new_temp_path(spark))


def duplicate_deliveries(spark: SparkSession, data: str) -> DataFrame:
    """Find archived CSV files that would load the same rows as another file in the same feed."""
    archives = [
        (delivery, delivery.archive.read(spark, data))
        for delivery in deliveries.DELIVERIES
    ]
    return delivery_audits.find_duplicate_deliveries(archives)


def csv_to_campaign_ranking(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Load archived CSV files into RAW, build the mart, run quality checks and rank campaigns."""
    target, staging_dir = target or new_temp_path(spark), new_temp_path(spark)
    run_concurrently(
        spark,
        [
            partial(_restore_archive, spark, d, data, staging_dir)
            for d in deliveries.DELIVERIES
        ],
    )
    roots = [child(target, subdir) for subdir in ("raw", "mart", "quality")]
    return refresh.full_refresh(spark, staging_dir, *roots, read=read_bundles)


def export_raw_csv(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Export the RAW tables as CSV and return daily control totals from the exported files."""
    target = target or new_temp_path(spark)
    export.export_tables(spark, data, [table.name for table in RAW_TABLES], target)
    return export.compute_exported_raw_totals(spark, target)


def export_mart_csv(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Export the daily marketing fact and its dimensions as CSV, and read the records back."""
    target = target or new_temp_path(spark)
    mart_root = new_temp_path(spark)
    mart.build_marketing_tables(read_raw(spark, data), mart_root)
    export.export_tables(spark, mart_root, EXPORTED_MART_TABLES, target)
    return export.read_exported_records(spark, target, EXPORTED_MART_TABLES)


def _load(
    spark: SparkSession, delivery: Delivery, data: str, raw_root: str | None
) -> str:
    raw_root = raw_root or new_temp_path(spark)
    delivery_dir = _restore_archive(spark, delivery, data, new_temp_path(spark))
    load.load_delivery(spark, delivery, delivery_dir, raw_root, read=read_bundles)
    return raw_root


def _restore_archive(
    spark: SparkSession, delivery: Delivery, data: str, folder: str
) -> str:
    delivery_dir = child(folder, delivery.table.name)
    restore_bundles(spark, delivery, data, delivery_dir)
    return delivery_dir
