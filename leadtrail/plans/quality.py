"""Plans for mart data quality checks and source data audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.jobs.mart import build_mart
from leadtrail.jobs.quality import run_checks
from leadtrail.operators import audits, funnel, integrity, quality
from leadtrail.session import new_temp_path
from leadtrail.sources import catalog
from leadtrail.sources.catalog import RAW_MARKETING, RAW_PRODUCTS, read, read_raw
from leadtrail.sources.files import child


def quality_gate(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build the mart, run the five checks, write their results and return each check's status."""
    target = target or new_temp_path(spark)
    build_mart(spark, data, child(target, "mart"))
    return run_checks(
        spark, data, child(target, "mart"), child(target, "quality"), enforce=False
    )


def approvals_without_application(spark: SparkSession, data: str) -> DataFrame:
    """Find approvals with no matching prior application."""
    return quality.approvals_without_application(RAW_PRODUCTS.read(spark, data))


def cards_without_account(spark: SparkSession, data: str) -> DataFrame:
    """Find customers who opened a card but never an account."""
    return quality.cards_without_account(RAW_PRODUCTS.read(spark, data))


def conversions_over_100(spark: SparkSession, data: str) -> DataFrame:
    """Find cohorts, campaigns and channels with a conversion rate above 100%."""
    fact = funnel.fact_funnel_customer(*read_raw(spark, data))
    return quality.conversions_over_100(funnel.funnel_kpis_daily(fact))


def reconcile(spark: SparkSession, data: str, target: str | None = None) -> DataFrame:
    """Build the mart and reconcile twelve of its stored totals against RAW."""
    target = target or new_temp_path(spark)
    build_mart(spark, data, target)
    fact_tables = (
        catalog.FACT_MARKETING_DAILY,
        catalog.FACT_FUNNEL_CUSTOMER,
        catalog.FUNNEL_KPIS_DAILY,
    )
    return quality.reconcile(read_raw(spark, data), *read(spark, target, *fact_tables))


def stage_dates_out_of_order(spark: SparkSession, data: str) -> DataFrame:
    """Find customers whose funnel stage dates are out of order."""
    raw = read_raw(spark, data)
    return quality.stage_dates_out_of_order(
        funnel.fact_funnel_customer(*raw), raw.customers
    )


def mart_key_tests(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Build the mart and count stored rows with duplicate keys or orphaned foreign keys."""
    target = target or new_temp_path(spark)
    build_mart(spark, data, target)
    mart_tables = {
        table.name: table.read(spark, target) for table in catalog.MART_TABLES
    }
    return integrity.check_key_constraints(mart_tables)


def raw_rule_tests(spark: SparkSession, data: str) -> DataFrame:
    """Count the RAW rows that violate each rule on values, duplicates and monetary amounts."""
    return audits.check_raw_rules(read_raw(spark, data))


def unknown_customer_events(spark: SparkSession, data: str) -> DataFrame:
    """Report events and spend excluded from the funnel for having no matching customer record."""
    return audits.unknown_customer_events(*read_raw(spark, data))


def ambiguous_first_touch(spark: SparkSession, data: str) -> DataFrame:
    """Find customers whose first-touch attribution depends on a tie-breaker."""
    return audits.ambiguous_first_touch(RAW_MARKETING.read(spark, data))


def late_arrival_report(spark: SparkSession, data: str) -> DataFrame:
    """Report arrival delays and delivery counts for the records in each event feed."""
    marketing, products = read(
        spark, data, catalog.MARKETING_FEED, catalog.PRODUCT_FEED
    )
    return audits.late_arrival_report({"marketing": marketing, "product": products})
