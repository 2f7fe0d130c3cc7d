"""Incrementally update the customer funnel fact and the cohort table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadtrail.domain import COHORT_KEYS, FUNNEL_COUNTS
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.skew import repeat_rows
from leadtrail.operators import progress
from leadtrail.operators.progress import FUNNEL_PROGRESS
from leadtrail.session import cached, run_concurrently, measured, sized_for
from leadtrail.sources.catalog import (
    FACT_FUNNEL_CUSTOMER,
    FEEDS,
    FUNNEL_KPIS_DAILY,
    LONG,
    TEXT,
    RawTables,
    nullable_fields,
)
from leadtrail.sources.ledger import LoadLedger, Watermark
from leadtrail.sources.tables import Table
from leadtrail.sources.upserts import UpsertTable


class Funnel:
    """The customer funnel fact under ``root``. Each load upserts only the changed customers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.customers = UpsertTable(
            spark, root, FUNNEL_PROGRESS, key=["customer_id"], bucketed=True
        )
        self.ledger = LoadLedger(spark, self.customers.path)

    def start_from(self, raw: RawTables) -> None:
        """Initialize any missing state tables from RAW."""
        if not self.customers.exists():
            partial_progress = [
                FUNNEL_PROGRESS.empty(self._spark),
                progress.progress_from_customers(raw.customers),
                progress.progress_from_events(raw.marketing, raw.products),
            ]
            with sized_for(self._spark, *raw):
                self.customers.create(progress.combine(union_by_name(partial_progress)))

    def catch_up(self, feed_root: str, until: Watermark) -> None:
        """Merge the events and customer changes from the stored watermarks up to ``until``."""

        def apply_load(
            load_number: int,
            marketing: DataFrame,
            products: DataFrame,
            changes: DataFrame,
        ) -> None:
            self.merge(
                load_number, progress.progress_from_feeds(changes, marketing, products)
            )

        self.ledger.catch_up(feed_root, FEEDS, until, apply_load)

    def merge(self, load_number: int, partial_progress: DataFrame) -> None:
        """Aggregate partial progress records and upsert them as load ``load_number``."""
        with measured(progress.combine(partial_progress)) as updates:
            self._store(
                load_number,
                progress.advance(
                    self.customers.read(before=load_number, only=updates), updates
                ),
            )

    def read(self) -> DataFrame:
        """Return the current fact rows, one per row of the current customer list."""
        return _to_fact_rows(self.customers.read())

    def publish(self, mart_root: str) -> None:
        """Publish the fact table's current snapshot to the mart."""
        self.customers.publish(FACT_FUNNEL_CUSTOMER, mart_root, _to_fact_rows)

    def _store(self, load_number: int, updated_progress: DataFrame) -> None:
        self.customers.write(load_number, updated_progress)


class FunnelWithCohorts(Funnel):
    """A funnel that also maintains the cohort table and logs each load's restatement deltas.

    A late-arriving lead with an earlier timestamp moves all of a customer's counts to another
    cohort, so published counts can decrease and cohorts can be deleted.
    """

    _COHORTS = Table(
        FUNNEL_KPIS_DAILY.name,
        StructType(FUNNEL_KPIS_DAILY.schema.fields + nullable_fields(customers=LONG)),
    )
    _LOG = Table(
        "funnel_restatements",
        StructType(
            nullable_fields(load=LONG, **dict.fromkeys(COHORT_KEYS, TEXT), action=TEXT)
            + nullable_fields(**dict.fromkeys(FUNNEL_COUNTS, LONG))
        ),
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.cohorts = UpsertTable(spark, root, self._COHORTS, key=list(COHORT_KEYS))
        self.log = UpsertTable(spark, root, self._LOG, key=["load", *COHORT_KEYS])

    def start_from(self, raw: RawTables) -> None:
        super().start_from(raw)
        if not self.cohorts.exists():
            if self.customers.last_load():
                raise ValueError(
                    f"{self.customers.path} was merged into without a cohort table"
                )
            self.cohorts.create(progress.cohort_counts(self.customers.read()))

    def read_kpis(self) -> DataFrame:
        """Return the cohort table's current rows."""
        return self.cohorts.read().select(*FUNNEL_KPIS_DAILY.columns)

    def _store(self, load_number: int, updated_progress: DataFrame) -> None:
        with (
            cached(updated_progress),
            cached(
                progress.restate_cohorts(
                    self.cohorts.read(before=load_number), updated_progress
                )
            ) as restated,
        ):
            log_entries = progress.restatement_log(restated).withColumn(
                "load", F.lit(load_number).cast(LONG)
            )
            write_tasks = [
                lambda: self.customers.write(load_number, updated_progress),
                lambda: self.cohorts.write(
                    load_number, restated, deleted=F.col("action") == "delete"
                ),
                lambda: self.log.write(load_number, log_entries),
            ]
            run_concurrently(self._spark, write_tasks)


def _to_fact_rows(customers: DataFrame) -> DataFrame:
    return repeat_rows(
        progress.to_funnel_fact(customers, progress.fact_rows().alias("copies")),
        "copies",
    )
