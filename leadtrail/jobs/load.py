"""Load delivered CSV files into RAW, or audit deliveries without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtrail.functions.frames import union_by_name
from leadtrail.operators.delivery_audits import (
    summarize_delivery_audit,
    get_invalid_lines,
    audit_archive,
)
from leadtrail.session import cached, checkpoint_dataframe
from leadtrail.sources.deliveries import (
    DELIVERIES,
    Delivery,
    LineReader,
    accepted,
    read_lines,
    get_rejected_lines,
    validate_lines,
)
from leadtrail.sources.tables import replace_table

AUDIT_TABLE = "delivery_audit"
REJECTED_LINES_TABLE = "delivery_faulty_lines"


class RejectedLinesError(ValueError):
    """Raised when a strict load encounters invalid lines."""


def load_delivery(
    spark: SparkSession,
    delivery: Delivery,
    input_path: str,
    raw_root: str,
    strict: bool = False,
    read: LineReader = read_lines,
) -> None:
    """Overwrite a RAW table with the valid CSV lines at ``input_path`` (a file, directory or glob).

    Invalid lines overwrite its quarantine table. If there are any, a ``strict`` load raises
    :class:`RejectedLinesError` and leaves the RAW table unchanged.
    """
    with cached(
        validate_lines(read(spark, input_path, delivery.table), delivery.table)
    ) as validated_lines:
        quarantined = delivery.quarantine.replace(
            get_rejected_lines(validated_lines), raw_root
        )
        if strict and not quarantined.isEmpty():
            raise RejectedLinesError(
                f"{quarantined.count()} {delivery.feed} lines were rejected;"
                f" see {delivery.quarantine.path(raw_root)}"
            )
        delivery.table.write(accepted(validated_lines, delivery.table), raw_root)


def audit_deliveries(
    spark: SparkSession, archive_root: str, audit_root: str
) -> DataFrame:
    """Write the invalid lines of all archived files, then write and return a per-file audit summary."""
    audit_results = checkpoint_dataframe(
        union_by_name(
            audit_archive(delivery.archive.read(spark, archive_root), delivery)
            for delivery in DELIVERIES
        )
    )
    replace_table(get_invalid_lines(audit_results), audit_root, REJECTED_LINES_TABLE)
    return replace_table(
        summarize_delivery_audit(audit_results), audit_root, AUDIT_TABLE
    )
