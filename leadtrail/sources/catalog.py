"""Table definitions for the RAW layer, its incremental feeds, and the star schema built from it."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadtrail.domain import COHORT_KEYS, FUNNEL_COUNTS
from leadtrail.functions.measures import MONEY
from leadtrail.session import run_concurrently
from leadtrail.sources.tables import DailyTable, EventTable, Table

TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
LONG = LongType()


def required_fields(**types: DataType) -> list[StructField]:
    """Build non-nullable schema fields."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in types.items()
    ]


def nullable_fields(**types: DataType) -> list[StructField]:
    """Build nullable schema fields."""
    return [StructField(name, data_type) for name, data_type in types.items()]


def _derived_table(name: str, /, **types: DataType) -> Table:
    return Table(name, StructType(nullable_fields(**types)))


RAW_CUSTOMERS = Table(
    "raw_customers",
    StructType(
        required_fields(
            customer_id=TEXT,
            created_date=DATE,
            age_band=TEXT,
            residency=TEXT,
            segment=TEXT,
        )
    ),
)
RAW_MARKETING = EventTable(
    "raw_marketing_events",
    StructType(
        required_fields(event_ts=TIME, customer_id=TEXT, campaign_id=TEXT)
        + required_fields(source=TEXT, channel=TEXT, device=TEXT, event_type=TEXT)
        + nullable_fields(cost=MONEY)
    ),
    cluster_by=("campaign_id", "channel", "event_type"),
)
RAW_PRODUCTS = EventTable(
    "raw_product_events",
    StructType(
        required_fields(
            event_ts=TIME, customer_id=TEXT, product_family=TEXT, event_type=TEXT
        )
        + nullable_fields(amount=MONEY)
    ),
    cluster_by=("product_family", "event_type"),
)
RAW_TABLES = (RAW_CUSTOMERS, RAW_MARKETING, RAW_PRODUCTS)

# The event feeds have at-least-once delivery: a redelivered record keeps its record_id.
_FEED_METADATA_FIELDS = required_fields(record_id=LONG, loaded_at=TIME)
MARKETING_FEED = Table(
    "new_marketing_events",
    StructType(_FEED_METADATA_FIELDS + RAW_MARKETING.schema.fields),
)
PRODUCT_FEED = Table(
    "new_product_events", StructType(_FEED_METADATA_FIELDS + RAW_PRODUCTS.schema.fields)
)
CUSTOMER_CHANGES = Table(
    "customer_changes",
    StructType(
        required_fields(change_id=LONG, changed_at=TIME, op=TEXT, customer_id=TEXT)
        + nullable_fields(
            created_date=DATE,
            age_band=TEXT,
            residency=TEXT,
            segment=TEXT,
            merged_into=TEXT,
        )
    ),
)
FEEDS = (MARKETING_FEED, PRODUCT_FEED, CUSTOMER_CHANGES)

# Holdout trial assignments, and product events for both the treatment and control groups.
TRIAL_ASSIGNMENTS = Table(
    "trial_assignments",
    StructType(
        required_fields(
            assignment_id=LONG, assigned_at=TIME, customer_id=TEXT, campaign_id=TEXT
        )
        + required_fields(held_out=BooleanType())
    ),
)
TRIAL_PRODUCTS = Table("trial_product_events", RAW_PRODUCTS.schema)

DIM_CUSTOMER = _derived_table(
    "dim_customer",
    customer_id=TEXT,
    age_band=TEXT,
    residency=TEXT,
    segment=TEXT,
    created_date=DATE,
)
DIM_CAMPAIGN = _derived_table("dim_campaign", campaign_id=TEXT, source=TEXT)
DIM_CHANNEL = _derived_table("dim_channel", channel_id=TEXT, channel=TEXT)
DIM_PRODUCT = _derived_table("dim_product", product_id=TEXT, product_family=TEXT)
DIM_DATE = _derived_table(
    "dim_date", date_id=TEXT, date=DATE, month=LONG, year=LONG, week=LONG
)
FACT_MARKETING_DAILY = _derived_table(
    "fact_marketing_daily",
    date_id=TEXT,
    campaign_id=TEXT,
    channel_id=TEXT,
    impressions=LONG,
    clicks=LONG,
    leads=LONG,
    cost=MONEY,
)
FACT_FUNNEL_CUSTOMER = _derived_table(
    "fact_funnel_customer",
    customer_id=TEXT,
    **dict.fromkeys(FUNNEL_COUNTS.values(), TEXT),
    first_campaign_id=TEXT,
    first_channel_id=TEXT,
)
FUNNEL_KPIS_DAILY = _derived_table(
    "funnel_kpis_daily",
    **dict.fromkeys(COHORT_KEYS, TEXT),
    **dict.fromkeys(FUNNEL_COUNTS, LONG),
)
MART_TABLES = (
    DIM_CUSTOMER,
    DIM_CAMPAIGN,
    DIM_CHANNEL,
    DIM_PRODUCT,
    DIM_DATE,
    FACT_MARKETING_DAILY,
    FACT_FUNNEL_CUSTOMER,
    FUNNEL_KPIS_DAILY,
)

# The daily fact table partitioned by date, so that individual days can be overwritten.
FACT_MARKETING_BY_DAY = DailyTable(
    FACT_MARKETING_DAILY.name,
    FACT_MARKETING_DAILY.schema,
    cluster_by=("campaign_id", "channel_id"),
)

# An optional fact table that is built on demand, not with the rest of the mart.
FACT_PRODUCT_DAILY = _derived_table(
    "fact_product_daily",
    date_id=TEXT,
    product_id=TEXT,
    **dict.fromkeys(("opened", "activated", "applied", "approved", "customers"), LONG),
    applied_amount=MONEY,
    approved_amount=MONEY,
)


class RawTables(NamedTuple):
    """DataFrames for the three RAW tables, in the order of ``RAW_TABLES``."""

    customers: DataFrame
    marketing: DataFrame
    products: DataFrame


def read(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``root``."""
    return [table.read(spark, root) for table in tables]


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """Read the three RAW tables from ``root``."""
    return RawTables(*read(spark, root, *RAW_TABLES))


def read_validated_raw(spark: SparkSession, root: str) -> RawTables:
    """Like :func:`read_raw`, but raise ``MissingValueError`` on a null in a required column."""
    checks = [
        partial(table.enforce_required, table.read(spark, root)) for table in RAW_TABLES
    ]
    return RawTables(*run_concurrently(spark, checks))
