"""Write, profile and query the RAW and mart layers of the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import MONEY, total
from leadtrail.jobs.mart import build_mart
from leadtrail.session import run_concurrently, sized_for, time_statistics
from leadtrail.sources.catalog import (
    MART_TABLES,
    RAW_TABLES,
    RawTables,
    read_validated_raw,
)
from leadtrail.sources.files import Folder
from leadtrail.sources.tables import EventTable, Table

_UTC_DATE_SQL = (
    "date_from_unix_date(CAST(floor(unix_seconds(event_ts) / 86400) AS INT))"
)


def write_warehouse(
    raw: RawTables,
    raw_root: str,
    mart_root: str,
    row_counts: Sequence[int] | None = None,
    staged_mart: str | None = None,
) -> None:
    """Overwrite the three RAW tables with ``raw`` and rebuild the mart.

    Events are partitioned by date. Each table is counted once to size all tasks, unless
    ``row_counts`` provides exact counts or upper bounds. If ``staged_mart`` is given, it is copied
    instead of rebuilding the mart, and must have been built from the same ``raw``.
    """
    spark = raw.customers.sparkSession
    row_counts = row_counts or [df.count() for df in raw]
    write_tasks = [
        partial(table.expecting(count).write, df, raw_root)
        for table, df, count in zip(RAW_TABLES, raw, row_counts, strict=True)
    ]
    with sized_for(spark, *raw, row_count=sum(row_counts)), time_statistics(spark):
        run_concurrently(spark, write_tasks)
        if staged_mart:
            _promote_staged_mart(spark, raw_root, staged_mart, mart_root)
        else:
            build_mart(spark, raw_root, mart_root, sum(row_counts))


def describe_warehouse(spark: SparkSession, raw_root: str, mart_root: str) -> DataFrame:
    """Return summary metrics for each stored table.

    Reports ``row_count`` and, where applicable, ``customers``, ``leads`` and ``money_total``.
    """

    def profile_table(table: Table, root: str) -> DataFrame:
        metrics = {
            "customer_id": F.count_distinct("customer_id").alias("customers"),
            "leads": total("leads").alias("leads"),
            **{
                name: total(name).alias("money_total")
                for name in table.columns_of(MONEY)
            },
        }
        return table.read(spark, root).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *[metric for name, metric in metrics.items() if name in table.columns],
        )

    layers = (RAW_TABLES, raw_root), (MART_TABLES, mart_root)
    return union_by_name(
        profile_table(table, root) for tables, root in layers for table in tables
    )


def publish(spark: SparkSession, mart_root: str, raw_root: str | None = None) -> None:
    """Register the stored tables as ``mart.NAME`` and ``raw.NAME`` views in the session catalog.

    The views list the underlying files on every query. Event views also expose ``event_date``,
    and filtering on it enables partition pruning.
    """
    for layer, tables, root in (
        ("mart", MART_TABLES, mart_root),
        ("raw", RAW_TABLES, raw_root),
    ):
        if root:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for table in tables:
                query = _build_select_sql(spark, table, root)
                spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table.name} AS {query}")


def run_sql(
    spark: SparkSession,
    sql: str,
    mart_root: str,
    raw_root: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register views with :func:`publish` and run ``sql``, binding its ``:named`` parameters."""
    publish(spark, mart_root, raw_root)
    return spark.sql(sql, dict(parameters or {}))


def _promote_staged_mart(
    spark: SparkSession, raw_root: str, staged_mart: str, mart_root: str
) -> None:
    """Validate RAW, then copy the staged mart to ``mart_root``.

    As with a rebuild, nothing is overwritten if a required RAW column contains a null.
    """
    read_validated_raw(spark, raw_root)
    copy_tasks = [
        partial(t.write, t.read(spark, staged_mart), mart_root) for t in MART_TABLES
    ]
    run_concurrently(spark, copy_tasks)


def _build_select_sql(spark: SparkSession, table: Table, root: str) -> str:
    location = table.location(spark, root)
    columns = [
        f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in table.schema
    ]
    if isinstance(table, EventTable):
        partition_count = Folder(spark, location).count("load_id=*/event_date=*")
        columns.append(
            f"{'CAST(event_date AS DATE)' if partition_count else _UTC_DATE_SQL} AS event_date"
        )
    return f"SELECT {', '.join(columns)} FROM parquet.`{location.replace('`', '``')}`"
