"""Export RAW and mart tables as CSV, with one directory per table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.dates import utc_date
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import MONEY, total
from leadtrail.session import run_concurrently
from leadtrail.sources.catalog import (
    DIM_DATE,
    FACT_PRODUCT_DAILY,
    MART_TABLES,
    RAW_TABLES,
    TEXT,
)
from leadtrail.sources.csv_files import read_csv, write_csv
from leadtrail.sources.files import child
from leadtrail.sources.tables import Table

EXPORTABLE_TABLES = {
    table.name: table for table in (*RAW_TABLES, *MART_TABLES, FACT_PRODUCT_DAILY)
}

# Columns to rename on export, by table.
EXPORT_COLUMN_RENAMES = {DIM_DATE.name: {"date": "full_date"}}


def export_tables(
    spark: SparkSession, root: str, table_names: Iterable[str], export_root: str
) -> None:
    """Export the named tables from ``root`` to ``<export_root>/<name>``, overwriting old exports."""

    def export_table(table: Table) -> None:
        df = table.read(spark, root).withColumnsRenamed(
            EXPORT_COLUMN_RENAMES.get(table.name, {})
        )
        write_csv(df, child(export_root, table.name))

    requested_names = set(table_names)
    if unknown_names := requested_names - EXPORTABLE_TABLES.keys():
        raise ValueError(f"no such table: {', '.join(sorted(unknown_names))}")
    run_concurrently(
        spark,
        [partial(export_table, EXPORTABLE_TABLES[name]) for name in requested_names],
    )


def read_exported_records(
    spark: SparkSession, export_root: str, table_names: Iterable[str]
) -> DataFrame:
    """Read the exports as a consumer would, returning table name, header and pipe-delimited record."""

    def read_records(name: str) -> DataFrame:
        df = read_csv(spark, child(export_root, name))
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("header"),
            F.array_join(F.array(*df.columns), "|", null_replacement="").alias(
                "record"
            ),
        )

    return union_by_name(
        run_concurrently(spark, [partial(read_records, name) for name in table_names])
    )


def compute_exported_raw_totals(spark: SparkSession, export_root: str) -> DataFrame:
    """Read the exported RAW tables with their schemas and apply :func:`compute_control_totals`."""
    return union_by_name(
        compute_control_totals(
            read_csv(spark, child(export_root, table.name), table.schema), table
        )
        for table in RAW_TABLES
    )


def compute_control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute daily row counts, monetary totals and text lengths to reconcile a RAW table copy."""
    day = utc_date("event_ts") if "event_ts" in table.columns else F.col("created_date")
    amount = F.coalesce(*table.columns_of(MONEY), F.lit(None).cast(MONEY))
    return df.groupBy(F.lit(table.name).alias("table_name"), day.alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count(amount).alias("money_rows"),
        total(amount).alias("money_total"),
        total(sum(map(F.length, table.columns_of(TEXT)))).alias("text_length"),
    )
