"""Command-line interface with one subcommand per job. Exits with 1 when a data check fails."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs import (
    append,
    erasure,
    export,
    load,
    marketing_daily,
    mart,
    quality,
    refresh,
    view_reports,
    warehouse,
)
from leadtrail.operators import reports, spend
from leadtrail.plans import all_plans
from leadtrail.session import build_session
from leadtrail.sources import catalog
from leadtrail.sources.catalog import FACT_MARKETING_DAILY, FUNNEL_KPIS_DAILY
from leadtrail.sources.deliveries import DELIVERIES
from leadtrail.sources.files import child
from leadtrail.sources.ledger import Watermark
from leadtrail.sources.tables import MissingValueError
from leadtrail.streaming import activity, funnel, ingest, matching
from leadtrail.streaming.runner import Inbox, RunOptions, await_queries

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_DELIVERIES_BY_FEED = {delivery.feed: delivery for delivery in DELIVERIES}
_EVENT_FEEDS = {"marketing": catalog.MARKETING_FEED, "product": catalog.PRODUCT_FEED}

# Maps each report name to its function and input mart tables.
_REPORTS = {
    "overview": (reports.kpi_overview, [FUNNEL_KPIS_DAILY]),
    "rates": (reports.conversion_rates, [FUNNEL_KPIS_DAILY]),
    "campaigns": (
        reports.campaign_performance,
        [FUNNEL_KPIS_DAILY, catalog.DIM_CAMPAIGN],
    ),
    "channels": (reports.channel_performance, [FUNNEL_KPIS_DAILY]),
    "segments": (
        reports.segments_of_mart,
        [catalog.FACT_FUNNEL_CUSTOMER, catalog.DIM_CUSTOMER],
    ),
    "costs": (
        spend.campaign_cost_efficiency,
        [FACT_MARKETING_DAILY, FUNNEL_KPIS_DAILY],
    ),
}

_PATH_ARG_HELP = {
    "data": "folder of source tables",
    "deliveries": "folder of delivered CSV files, named after their RAW tables",
    "evidence": "folder for the quality checks' findings",
    "feeds": "folder of the event feeds and the customer change log",
    "files": "CSV file, folder or pattern",
    "inbox": "folder in which files arrive",
    "marketing": "folder in which Parquet files of marketing events arrive",
    "mart": "folder of the mart tables",
    "products": "folder in which Parquet files of product events arrive",
    "raw": "folder of the RAW tables",
    "root": "folder of the RAW or mart tables",
    "state": "folder of the updatable tables",
    "target": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (quality.QualityError, load.RejectedLinesError, MissingValueError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=40)
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of source tables."""
    plan = all_plans()[args.name]
    if "target" in inspect.signature(plan).parameters:
        return plan(spark, args.data, args.target)
    if args.target:
        raise SystemExit(
            f"{args.name} stores no tables; use --output to keep its result"
        )
    return plan(spark, args.data)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a RAW table from delivered CSV files."""
    load.load_delivery(
        spark, _DELIVERIES_BY_FEED[args.feed], args.files, args.raw, args.strict
    )


def _build_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the star schema from RAW."""
    mart.build_mart(spark, args.raw, args.mart)
    return mart.describe_mart(spark, args.mart)


def _run_quality_checks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality checks and fail if any finds a violation."""
    return quality.run_checks(spark, args.raw, args.mart, args.evidence)


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the dashboard's serving table."""
    return mart.refresh_dashboard(spark, args.mart)


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard report against the mart."""
    report, tables = _REPORTS[args.name]
    return report(*catalog.read(spark, args.mart, *tables), view=_view_from_args(args))


def _write_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all reports using the same campaign, channel and date filters."""
    return view_reports.write_reports(
        spark, args.raw, args.target, _view_from_args(args)
    )


def _view_from_args(args: Namespace) -> reports.View:
    return reports.View(args.campaigns, args.channels, args.first_day, args.last_day)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over mart.NAME, and over raw.NAME if RAW is given."""
    return warehouse.run_sql(spark, args.text, args.mart, args.raw)


def _erase_deleted_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase customers from RAW and the mart if the change log marks them as deleted."""
    deleted_ids = erasure.get_deleted_customer_ids(
        catalog.CUSTOMER_CHANGES.read(spark, args.feeds)
    )
    erasure.erase_customers(spark, deleted_ids, args.raw, args.mart)
    return warehouse.describe_warehouse(spark, args.raw, args.mart)


def _export_tables(spark: SparkSession, args: Namespace) -> None:
    """Export RAW or mart tables as CSV."""
    export.export_tables(spark, args.root, args.tables, args.target)


def _run_full_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all deliveries, rebuild and check the mart, and rank the campaigns."""
    output_dirs = args.raw, args.mart, args.evidence
    return refresh.full_refresh(spark, args.deliveries, *output_dirs, args.strict)


def _run_incremental_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update RAW, the mart and the dashboard from the feeds."""
    watermark = Watermark(args.until, args.until_change)
    until = None if watermark == Watermark() else watermark
    refresh.incremental_refresh(
        spark, args.feeds, args.raw, args.state, args.mart, until
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily marketing fact table for a date range."""
    marketing_daily.partition_marketing_daily(spark, args.raw, args.mart)
    date_range = args.first_day, args.last_day
    marketing_daily.backfill_marketing_daily(
        spark, args.raw, args.mart, *date_range, args.feeds
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy RAW to a new folder, compacting small files."""
    append.compact_events(spark, args.raw, args.target)
    catalog.RAW_CUSTOMERS.write(
        catalog.RAW_CUSTOMERS.read(spark, args.raw), args.target
    )


def _stream_csv(spark: SparkSession, args: Namespace) -> None:
    """Append incoming CSV files to a RAW event table."""
    delivery = _DELIVERIES_BY_FEED[args.feed]
    options = RunOptions(args.every)
    ingest.ingest_csv(
        spark, delivery, Inbox(args.inbox), args.raw, options
    ).awaitTermination()


def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream an event feed to the target folder, deduplicating redelivered events."""
    feed = _EVENT_FEEDS[args.feed]
    options = RunOptions(args.every)
    ingest.drop_redeliveries(
        spark, feed, Inbox(args.inbox), args.target, options
    ).awaitTermination()


def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to the daily fact table, funnel, cohorts, lead matches and click alerts."""
    marketing = Inbox(args.marketing)
    products = Inbox(args.products)
    customers = catalog.RAW_CUSTOMERS.read(spark, args.raw)
    state_path = partial(child, args.state)
    jobs = [
        (activity.MarketingDailyStream(spark, state_path("daily")), [marketing]),
        (activity.ClickBurstStream(spark, state_path("bursts")), [marketing]),
        (
            funnel.FunnelCustomerStream(customers, state_path("customers")),
            [marketing, products],
        ),
        (
            funnel.FunnelKpiStream(customers, state_path("cohorts")),
            [marketing, products],
        ),
        (
            matching.AccountLeadMatchStream(spark, state_path("matches")),
            [marketing, products],
        ),
    ]
    await_queries(job.start(*inboxes, RunOptions(args.every)) for job, inboxes in jobs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leadtrail", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str, has_result: bool = False
    ) -> ArgumentParser:
        sub = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for path_arg in path_args:
            sub.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        if has_result:
            sub.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            sub.add_argument(
                "--show", type=int, default=50, help="or print this many of its rows"
            )
        return sub

    for add_group in (
        _add_raw_commands,
        _add_mart_commands,
        _add_query_commands,
        _add_stream_commands,
    ):
        add_group(add_command)
    return parser


def _add_raw_commands(add: Callable[..., ArgumentParser]) -> None:
    sub = add("load", _load, "files", "raw")
    sub.add_argument("feed", choices=_DELIVERIES_BY_FEED)
    sub.add_argument("--strict", action="store_true", help="fail on any rejected line")

    add("compact", _compact, "raw", "target")


def _add_mart_commands(add: Callable[..., ArgumentParser]) -> None:
    add("build-mart", _build_mart, "raw", "mart", has_result=True)
    add("check", _run_quality_checks, "raw", "mart", "evidence", has_result=True)
    add("dashboard", _refresh_dashboard, "mart", has_result=True)
    add("erase", _erase_deleted_customers, "feeds", "raw", "mart", has_result=True)

    sub = add(
        "refresh",
        _run_full_refresh,
        "deliveries",
        "raw",
        "mart",
        "evidence",
        has_result=True,
    )
    sub.add_argument(
        "--strict", action="store_true", help="fail on a rejected line or a violation"
    )

    sub = add("update", _run_incremental_refresh, "feeds", "raw", "state", "mart")
    sub.add_argument(
        "--until", type=datetime.fromisoformat, help="last loaded_at to apply"
    )
    sub.add_argument("--until-change", type=int, help="last change_id to apply")

    sub = add("backfill", _backfill, "raw", "mart")
    sub.add_argument("first_day", type=date.fromisoformat)
    sub.add_argument("last_day", type=date.fromisoformat)
    sub.add_argument("--feeds", help="also use feed events that are not in RAW yet")


def _add_query_commands(add: Callable[..., ArgumentParser]) -> None:
    report_parser = add("report", _run_report, "mart", has_result=True)
    report_parser.add_argument("name", choices=_REPORTS)
    for sub in (
        report_parser,
        add("reports", _write_reports, "raw", "target", has_result=True),
    ):
        sub.add_argument("--campaigns", nargs="+")
        sub.add_argument("--channels", nargs="+")
        sub.add_argument("--first-day", type=date.fromisoformat)
        sub.add_argument("--last-day", type=date.fromisoformat)

    sub = add("query", _run_query, "data", has_result=True)
    sub.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="%(choices)s"
    )
    sub.add_argument(
        "--target", help="folder for the tables that the query stores, if any"
    )

    sub = add("sql", _run_sql, "mart", has_result=True)
    sub.add_argument("text")
    sub.add_argument("--raw", help=_PATH_ARG_HELP["raw"])

    sub = add("export", _export_tables, "root", "target")
    sub.add_argument("tables", nargs="+", choices=export.EXPORTABLE_TABLES)


def _add_stream_commands(add: Callable[..., ArgumentParser]) -> None:
    csv_parser = add("stream-csv", _stream_csv, "inbox", "raw")
    feed_parser = add("stream-feed", _stream_feed, "inbox", "target")
    events_parser = add(
        "stream-events", _stream_events, "marketing", "products", "raw", "state"
    )
    for sub in (csv_parser, feed_parser):
        sub.add_argument("feed", choices=_EVENT_FEEDS)
    for sub in (csv_parser, feed_parser, events_parser):
        sub.add_argument(
            "--every", help='keep running and look for files, e.g. every "1 minute"'
        )
