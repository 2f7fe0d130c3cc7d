"""Build the dimension tables and update them incrementally from the feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadtrail.functions.frames import union_by_name
from leadtrail.operators import dimensions
from leadtrail.operators.customers import is_delete, get_latest_changes
from leadtrail.session import run_concurrently, measured
from leadtrail.sources import catalog
from leadtrail.sources.catalog import DIM_CUSTOMER, LONG, TEXT, TIME, RawTables
from leadtrail.sources.ledger import LoadLedger, Watermark
from leadtrail.sources.tables import Table
from leadtrail.sources.upserts import UpsertTable

# Dimensions derived from the values observed so far. The first column of each is its key.
OBSERVED_DIMENSIONS = {
    "campaign": catalog.DIM_CAMPAIGN,
    "channel": catalog.DIM_CHANNEL,
    "product": catalog.DIM_PRODUCT,
    "date": catalog.DIM_DATE,
}


def build_dimensions(spark: SparkSession, raw_root: str, mart_root: str) -> None:
    """Rebuild the campaign, channel, product and date dimensions from RAW."""
    observed_dims = _build_observed_dimensions(catalog.read_raw(spark, raw_root))
    run_concurrently(
        spark, [partial(table.write, df, mart_root) for table, df in observed_dims]
    )


def merge_dimensions(
    spark: SparkSession, feed_root: str, mart_root: str, until: Watermark
) -> None:
    """Insert new campaigns, channels, products and dates from the feeds, up to ``until``.

    The merge is insert-only: existing members are never rewritten or duplicated.
    """
    # Store the watermark inside a dimension's directory so that a rebuild resets it.
    ledger = LoadLedger(spark, catalog.DIM_DATE.path(mart_root))

    def apply_load(
        load_number: int, marketing: DataFrame, products: DataFrame, changes: DataFrame
    ) -> None:
        insert_members(spark, RawTables(changes, marketing, products), mart_root)

    ledger.catch_up(feed_root, catalog.FEEDS, until, apply_load)


def insert_members(spark: SparkSession, news: RawTables, mart_root: str) -> None:
    """Insert missing dimension members found in the new customer records and events."""

    def insert_missing(table: Table, members: DataFrame) -> None:
        new_members = members.join(
            table.read(spark, mart_root), table.columns[0], "left_anti"
        )
        new_members.select(*table.columns).write.mode("append").parquet(
            table.path(mart_root)
        )

    run_concurrently(
        spark,
        [
            partial(insert_missing, table, df)
            for table, df in _build_observed_dimensions(news)
        ],
    )


def read_dimension_members(spark: SparkSession, mart_root: str) -> DataFrame:
    """Return ``dimension`` and ``member_id`` for every row in the four dimensions' current files."""
    return union_by_name(
        table.read(spark, mart_root).select(
            F.lit(name).alias("dimension"), F.col(table.columns[0]).alias("member_id")
        )
        for name, table in OBSERVED_DIMENSIONS.items()
    )


class CustomerDimension:
    """The customer dimension under ``root``, updated incrementally from the CDC feed.

    Each changed row, including tombstones, stores the log position of its last applied change.
    Older changes never overwrite newer ones, so out-of-order and duplicate changes are safe.
    """

    _STORED = Table(
        DIM_CUSTOMER.name,
        StructType(
            DIM_CUSTOMER.schema.fields
            + catalog.nullable_fields(changed_at=TIME, change_id=LONG, op=TEXT)
        ),
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        key_columns = ["customer_id"]
        self.table = UpsertTable(
            spark, root, self._STORED, key_columns, keys_repeat=True, bucketed=True
        )
        self.ledger = LoadLedger(spark, self.table.path)

    def start_from(self, customers: DataFrame) -> None:
        """Initialize the dimension from ``customers`` if it does not exist."""
        if not self.table.exists():
            self.table.create(
                union_by_name([customers, self._STORED.empty(customers.sparkSession)])
            )

    def catch_up(self, feed_root: str, until: Watermark) -> None:
        """Merge pending changes up to ``until``."""
        feeds = [catalog.CUSTOMER_CHANGES]
        self.ledger.catch_up(
            feed_root, feeds, until, lambda _, changes: self.merge(changes)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes atomically."""
        log_position = F.struct("changed_at", "change_id")
        with measured(get_latest_changes(changes)) as latest_changes:
            stored = self.table.read(only=latest_changes).dropna(subset="change_id")
            applied_positions = stored.select(
                "customer_id", log_position.alias("applied")
            )
            is_newer = F.isnull("applied") | (log_position > F.col("applied"))
            newer_changes = latest_changes.join(
                applied_positions, "customer_id", "left"
            ).filter(is_newer)
            self.table.write(self.table.last_load() + 1, newer_changes)

    def read(self) -> DataFrame:
        """Return the dimension's current rows, excluding deleted customers."""
        return _drop_deleted_customers(self.table.read())

    def publish(self, mart_root: str) -> None:
        """Publish the dimension's current snapshot to the mart."""
        self.table.publish(DIM_CUSTOMER, mart_root, _drop_deleted_customers)


def _drop_deleted_customers(stored: DataFrame) -> DataFrame:
    return stored.filter(F.isnull("op") | ~is_delete()).select(*DIM_CUSTOMER.columns)


def _build_observed_dimensions(raw: RawTables) -> list[tuple[Table, DataFrame]]:
    return [
        (catalog.DIM_CAMPAIGN, dimensions.dim_campaign(raw.marketing)),
        (catalog.DIM_CHANNEL, dimensions.dim_channel(raw.marketing)),
        (catalog.DIM_PRODUCT, dimensions.dim_product(raw.products)),
        (catalog.DIM_DATE, dimensions.dim_date(*raw)),
    ]
