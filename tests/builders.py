"""Helpers for building source rows and writing them as Parquet. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadtrail.sources import catalog
from leadtrail.sources.deliveries import DELIVERIES
from leadtrail.sources.tables import Table

SOURCE_TABLES = {
    table.name: table
    for table in (
        *catalog.RAW_TABLES,
        catalog.MARKETING_FEED,
        catalog.PRODUCT_FEED,
        catalog.CUSTOMER_CHANGES,
        catalog.TRIAL_ASSIGNMENTS,
        catalog.TRIAL_PRODUCTS,
        *(delivery.archive for delivery in DELIVERIES),
    )
}


def at(timestamp: str | datetime) -> datetime:
    """Return an ISO string or datetime as a datetime with its time zone set to UTC."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return timestamp.replace(tzinfo=timezone.utc)


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def to_decimal(value: str | int | None) -> Decimal | None:
    return None if value is None else Decimal(value)


def customer(
    who, created="2025-01-01", age_band="26-35", residency="AD", segment="mass"
) -> dict:
    return {
        "customer_id": who,
        "created_date": day(created),
        "age_band": age_band,
        "residency": residency,
        "segment": segment,
    }


def touch(
    when,
    who,
    event_type,
    campaign_id="CMP01",
    channel="web",
    cost=None,
    source="meta",
    device="mobile",
) -> dict:
    return {
        "event_ts": at(when),
        "customer_id": who,
        "campaign_id": campaign_id,
        "source": source,
        "channel": channel,
        "device": device,
        "event_type": event_type,
        "cost": to_decimal(cost),
    }


def product(when, who, stage, amount=None) -> dict:
    product_family, event_type = stage.split(" ", 1)
    return {
        "event_ts": at(when),
        "customer_id": who,
        "product_family": product_family,
        "event_type": event_type,
        "amount": to_decimal(amount),
    }


def feed_record(record_id, loaded_at, event: dict) -> dict:
    return {"record_id": record_id, "loaded_at": loaded_at and at(loaded_at), **event}


def change(change_id, when, op, who, merged_into=None, **attributes) -> dict:
    record = {"customer_id": who} if op == "delete" else customer(who, **attributes)
    metadata = {"change_id": change_id, "changed_at": at(when), "op": op}
    return {**metadata, **record, "merged_into": merged_into}


def holdout_assignment(assignment_id, when, who, campaign_id, held_out) -> dict:
    assignment = {
        "assignment_id": assignment_id,
        "assigned_at": at(when),
        "customer_id": who,
    }
    return {**assignment, "campaign_id": campaign_id, "held_out": held_out}


def archive_rows(lines_by_file: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build one archive row for each line of each file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        for file_name, lines in lines_by_file.items()
        for line_no, line_text in enumerate(lines, start=1)
    ]


def arrow(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema.toNullable()))


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows))


def store(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are empty."""
    assert tables.keys() <= SOURCE_TABLES.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in SOURCE_TABLES.items():
        pq.write_table(arrow(table, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)
