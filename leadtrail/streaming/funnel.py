"""Streaming jobs that track customer funnel progress from marketing and product events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadtrail.jobs.funnel import FunnelWithCohorts
from leadtrail.operators import progress
from leadtrail.session import measured, get_shuffle_partitions
from leadtrail.sources.catalog import (
    FACT_FUNNEL_CUSTOMER,
    RAW_MARKETING,
    RAW_PRODUCTS,
    RawTables,
)
from leadtrail.sources.tables import BucketedTable
from leadtrail.sources.upserts import UpsertTable
from leadtrail.streaming.runner import AVAILABLE_NOW, Inbox, RunOptions, start

_ID_SCHEMA = FACT_FUNNEL_CUSTOMER.schema[:1]


class FunnelCustomerStream:
    """Maintains one funnel row under ``root`` for each of ``customers`` who reached any stage."""

    def __init__(self, customers: DataFrame, root: str) -> None:
        self._spark = customers.sparkSession
        self._customers = customers
        self._root = root
        self.table = UpsertTable(
            self._spark, root, FACT_FUNNEL_CUSTOMER, key=["customer_id"]
        )

    def start(
        self, marketing: Inbox, products: Inbox, options: RunOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query. Each micro-batch upserts the customers with new events.

        Customer ids are written to a bucketed table at startup, so a small batch scans few buckets.
        """
        num_buckets = get_shuffle_partitions(self._spark)
        ids_table = BucketedTable(
            "listed_customers", _ID_SCHEMA, "customer_id", num_buckets
        )
        ids_table.write(self._customers.select("customer_id").distinct(), self._root)

        def write_batch(load: int, batch: DataFrame) -> None:
            # Repartition to drop the batch's sort order, which makes caching fail in Spark 4.1
            # when one of the two streams has no new files.
            with measured(batch.repartition("customer_id")) as updates:
                buckets = ids_table.buckets_of(updates)
                customer_ids = ids_table.scan(
                    batch.sparkSession, ids_table.path(self._root), buckets
                )
                self.table.write(load, updates.join(customer_ids, "customer_id"))

        funnel = progress.to_funnel_fact(
            progress.combine(_read_progress_stream(self._spark, marketing, products))
        )
        return start(funnel, write_batch, self.table.path, options)


class FunnelKpiStream:
    """Maintains the cohort table for ``customers`` under ``root``, matching a full rebuild.

    Moving a customer between cohorts requires their row from before the batch, which a streaming
    aggregation does not expose. The stored funnel serves as the state instead, as in batch merges.
    """

    def __init__(self, customers: DataFrame, root: str) -> None:
        self._spark = customers.sparkSession
        self._customers = customers
        self._root = root
        self.funnel = FunnelWithCohorts(self._spark, root)

    def start(
        self, marketing: Inbox, products: Inbox, options: RunOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start or resume the query. Customers are read only on the first start."""

        def write_batch(load: int, batch: DataFrame) -> None:
            FunnelWithCohorts(batch.sparkSession, self._root).merge(load, batch)

        empty_events = RAW_MARKETING.empty(self._spark), RAW_PRODUCTS.empty(self._spark)
        self.funnel.start_from(RawTables(self._customers, *empty_events))
        progress_df = _read_progress_stream(self._spark, marketing, products)
        return start(progress_df, write_batch, self.funnel.cohorts.path, options)


def _read_progress_stream(
    spark: SparkSession, marketing: Inbox, products: Inbox
) -> DataFrame:
    return progress.progress_from_events(
        marketing.stream(spark, RAW_MARKETING), products.stream(spark, RAW_PRODUCTS)
    )
