"""Run a full refresh from delivered files or an incremental refresh from the feeds."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs.append import (
    append_load,
    count_completed_loads,
    has_started_feed_load,
    has_stragglers,
)
from leadtrail.jobs.dimensions import (
    CustomerDimension,
    build_dimensions,
    insert_members,
)
from leadtrail.jobs.erasure import list_started_erasures
from leadtrail.jobs.funnel import FunnelWithCohorts
from leadtrail.jobs.load import load_delivery
from leadtrail.jobs.marketing_daily import MarketingDaily
from leadtrail.jobs.mart import build_mart, refresh_dashboard
from leadtrail.jobs.quality import run_checks
from leadtrail.operators import progress
from leadtrail.operators.spend import campaign_ranking
from leadtrail.session import run_concurrently
from leadtrail.sources import catalog
from leadtrail.sources.catalog import FACT_MARKETING_DAILY, FUNNEL_KPIS_DAILY, RawTables
from leadtrail.sources.deliveries import DELIVERIES, Delivery, LineReader, read_lines
from leadtrail.sources.files import Folder, child, escape_glob
from leadtrail.sources.ledger import (
    LoadLedger,
    IncrementalLoad,
    Watermark,
    get_high_watermark,
)


def full_refresh(
    spark: SparkSession,
    delivery_folder: str,
    raw_root: str,
    mart_root: str,
    quality_root: str,
    strict: bool = False,
    read: LineReader = read_lines,
) -> DataFrame:
    """Load deliveries, rebuild and validate the mart, refresh the dashboard and rank campaigns.

    Each feed is read from the files or directories in ``delivery_folder`` prefixed with its RAW
    table name, such as ``raw_customers.csv``. Rejected lines and failed checks are saved; a
    ``strict`` run also raises on them. Every stage fully overwrites its output, so the refresh
    is idempotent and can be rerun after an interruption at any point.
    """

    def load_raw_table(delivery: Delivery) -> None:
        input_glob = child(escape_glob(delivery_folder), f"{delivery.table.name}*")
        load_delivery(spark, delivery, input_glob, raw_root, strict, read)

    run_concurrently(
        spark, [partial(load_raw_table, delivery) for delivery in DELIVERIES]
    )
    build_mart(spark, raw_root, mart_root)
    run_checks(spark, raw_root, mart_root, quality_root, enforce=strict)
    refresh_dashboard(spark, mart_root)
    return campaign_ranking(
        FACT_MARKETING_DAILY.read(spark, mart_root),
        FUNNEL_KPIS_DAILY.read(spark, mart_root),
    )


def incremental_refresh(
    spark: SparkSession,
    feed_root: str,
    raw_root: str,
    state_root: str,
    mart_root: str,
    until: Watermark | None = None,
) -> None:
    """Apply new feed records, up to ``until`` if given, to RAW, the mart and the dashboard.

    The first run initializes the state tables under ``state_root`` from RAW. Later runs merge new
    records into those tables and publish the changes to the mart without reading RAW history,
    and write nothing if there are no new records. After a :func:`full_refresh` or an erasure, pass
    a new ``state_root``; processing resumes after the feed records already in RAW.
    """
    mart = _IncrementalMart(spark, state_root, mart_root)
    ledger = LoadLedger(spark, state_root)
    base_version = _RawVersion.of(spark, raw_root, state_root)
    if set(list_started_erasures(spark, raw_root)) - set(base_version.erasures):
        raise ValueError(
            f"{state_root} may hold erased customers; discard it and give a new one"
        )
    if not ledger.has_loads():
        mart.start_from(raw_root)
    elif ledger.last_load() and not has_started_feed_load(spark, raw_root):
        raise ValueError(
            f"{raw_root} was replaced after {state_root} was built from it"
        )

    def apply_load(load: IncrementalLoad) -> None:
        with ledger.new_rows(load, catalog.CUSTOMER_CHANGES, feed_root) as changes:
            events = append_load(spark, feed_root, raw_root, load, base_version.loads)
            mart.merge(load.number, RawTables(changes, *events))
        mart.publish()

    def has_late_records() -> bool:
        has_late_changes = ledger.has_stragglers(feed_root, catalog.CUSTOMER_CHANGES)
        return has_late_changes or has_stragglers(spark, feed_root, raw_root)

    ledger.advance(
        until or get_high_watermark(*catalog.read(spark, feed_root, *catalog.FEEDS)),
        apply_load,
        has_late_records,
    )
    if not ledger.has_loads():
        mart.publish()


@dataclass(frozen=True)
class _RawVersion:
    """RAW's feed load counts and erasure markers at the time the state was initialized."""

    loads: dict[str, int] = field(default_factory=dict)
    erasures: list[str] = field(default_factory=list)

    _FILE = "_ORIGIN"

    @classmethod
    def of(cls, spark: SparkSession, raw_root: str, state_root: str) -> _RawVersion:
        """Read the RAW version from ``state_root``, recording it first if the state is new."""
        state_dir = Folder(spark, state_root)
        if not state_dir.has(cls._FILE):
            if LoadLedger(spark, state_root).has_loads():
                return cls()
            current_version = cls(
                count_completed_loads(spark, raw_root),
                list_started_erasures(spark, raw_root),
            )
            state_dir.create(cls._FILE, json.dumps(asdict(current_version)))
        return cls(**json.loads(state_dir.read(cls._FILE)))


class _IncrementalMart:
    """Coordinates incremental updates to all eight mart tables."""

    def __init__(self, spark: SparkSession, state_root: str, mart_root: str) -> None:
        self._spark = spark
        self._mart_root = mart_root
        self._customers = CustomerDimension(spark, state_root)
        self._daily = MarketingDaily(spark, state_root)
        self._funnel = FunnelWithCohorts(spark, state_root)

    def start_from(self, raw_root: str) -> None:
        raw = catalog.read_validated_raw(self._spark, raw_root)
        build_tasks = [
            partial(build_dimensions, self._spark, raw_root, self._mart_root),
            partial(self._customers.start_from, raw.customers),
            partial(self._daily.start_from, raw.marketing),
            partial(self._funnel.start_from, raw),
        ]
        run_concurrently(self._spark, build_tasks)

    def merge(self, load_number: int, batch: RawTables) -> None:
        merge_tasks = [
            partial(insert_members, self._spark, batch, self._mart_root),
            partial(self._customers.merge, batch.customers),
            partial(self._daily.merge, load_number, batch.marketing),
            partial(
                self._funnel.merge, load_number, progress.progress_from_feeds(*batch)
            ),
        ]
        run_concurrently(self._spark, merge_tasks)

    def publish(self) -> None:
        write_tasks = [
            partial(self._customers.publish, self._mart_root),
            partial(self._funnel.publish, self._mart_root),
            partial(FACT_MARKETING_DAILY.write, self._daily.read(), self._mart_root),
            partial(FUNNEL_KPIS_DAILY.write, self._funnel.read_kpis(), self._mart_root),
        ]
        run_concurrently(self._spark, write_tasks)
        refresh_dashboard(self._spark, self._mart_root)
