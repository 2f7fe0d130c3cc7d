"""Run the five data quality checks on RAW and the stored mart, and save the violating rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.operators import quality
from leadtrail.session import run_concurrently
from leadtrail.sources import catalog
from leadtrail.sources.tables import replace_table

CHECK_RESULTS_TABLE = "quality_verdict"


class QualityError(RuntimeError):
    """Raised when a check fails. ``violations`` maps each failed check to its violation count."""

    def __init__(self, violations: dict[str, int]) -> None:
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"failed quality checks: {summary}")
        self.violations = violations


def run_checks(
    spark: SparkSession,
    raw_root: str,
    mart_root: str,
    quality_root: str,
    enforce: bool = True,
) -> DataFrame:
    """Write each check's violating rows under its name, then write and return the check results.

    If ``enforce`` is true, a failed check raises :class:`QualityError`, but only after all checks
    have run and all violations and results have been written.
    """
    violations_by_check = _find_violations(spark, raw_root, mart_root)
    write_tasks = [
        partial(replace_table, df, quality_root, name)
        for name, df in violations_by_check.items()
    ]
    violation_counts = union_by_name(
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("violations"))
        for name, df in zip(violations_by_check, run_concurrently(spark, write_tasks))
    )
    check_results = replace_table(
        violation_counts.withColumn("passed", F.col("violations") == 0),
        quality_root,
        CHECK_RESULTS_TABLE,
    )
    if enforce:
        failed_checks = {
            row.check_name: row.violations
            for row in check_results.collect()
            if not row.passed
        }
        if failed_checks:
            raise QualityError(failed_checks)
    return check_results


def _find_violations(
    spark: SparkSession, raw_root: str, mart_root: str
) -> dict[str, DataFrame]:
    raw = catalog.read_raw(spark, raw_root)
    customers = catalog.DIM_CUSTOMER.read(spark, mart_root)
    marketing_daily = catalog.FACT_MARKETING_DAILY.read(spark, mart_root)
    funnel = catalog.FACT_FUNNEL_CUSTOMER.read(spark, mart_root)
    kpis = catalog.FUNNEL_KPIS_DAILY.read(spark, mart_root)
    return {
        "approvals_without_application": quality.approvals_without_application(
            raw.products
        ),
        "cards_without_account": quality.cards_without_account(raw.products),
        "conversions_over_100": quality.conversions_over_100(kpis),
        "reconcile": quality.reconcile(raw, marketing_daily, funnel, kpis).filter(
            ~F.col("ok")
        ),
        "stage_dates_out_of_order": quality.stage_dates_out_of_order(funnel, customers),
    }
