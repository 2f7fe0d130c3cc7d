"""Audits of archived CSV files for load errors and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtrail.functions.frames import union_by_name
from leadtrail.functions.measures import sum_columns
from leadtrail.functions.skew import lookup_join
from leadtrail.session import checkpoint_dataframe
from leadtrail.sources.deliveries import (
    PARSE_ERRORS,
    Delivery,
    is_blank,
    is_header,
    parse_lines,
)

_ERROR_DETAIL_COLUMNS = ("line_no", "fault", "line_text")


def audit_archive(archive: DataFrame, delivery: Delivery) -> DataFrame:
    """Audit a feed's files, returning one row per invalid line and one per file for other lines.

    Data lines are parsed in the RAW table's column order, regardless of the file's header.
    """
    is_data = (F.col("line_no") > 1) & ~is_blank("line_text")
    is_invalid = is_data & F.isnotnull("fault")
    is_valid_header = (F.col("line_no") == 1) & is_header("line_text", delivery.table)
    error_details = [
        F.when(is_invalid, F.col(name)).alias(name) for name in _ERROR_DETAIL_COLUMNS
    ]
    return (
        parse_lines(archive, delivery.table)
        .groupBy(F.lit(delivery.feed).alias("feed"), "file_name", *error_details)
        .agg(
            F.bool_or(is_valid_header).alias("header_ok"),
            F.count_if(is_data).alias("data_lines"),
        )
    )


def get_invalid_lines(audit_results: DataFrame) -> DataFrame:
    """Return the invalid lines from the output of :func:`audit_archive`."""
    return audit_results.dropna(subset="fault").select(
        "feed", "file_name", *_ERROR_DETAIL_COLUMNS
    )


def summarize_delivery_audit(audit_results: DataFrame) -> DataFrame:
    """Count :func:`audit_archive` errors per file and flag the files a strict load would accept."""
    return audit_results.groupBy("feed", "file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        *sum_columns(["data_lines"]),
        *[F.count_if(F.col("fault") == error).alias(error) for error in PARSE_ERRORS],
        (F.bool_or("header_ok") & (F.count("fault") == 0)).alias("accepted"),
    )


def find_duplicate_deliveries(
    archives: Iterable[tuple[Delivery, DataFrame]],
) -> DataFrame:
    """Find files that would load the same rows, in any order, as another file of the same feed.

    The loader does not detect a file redelivered under a new name, so its ``data_lines`` are
    double-counted. Only valid records are compared, using a 120-bit fingerprint of their values;
    blank lines, invalid lines and quoting are ignored. The file name that sorts first is reported
    as ``original_file``.
    """
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10) for start in (1, 16)
    ]
    checksums = [F.sum(part.cast("decimal(20,0)")) for part in digest_parts]
    files = checkpoint_dataframe(
        union_by_name(_hash_valid_records(*archive) for archive in archives)
        .groupBy("feed", "file_name")
        .agg(
            F.concat_ws(":", "feed", *checksums).alias("fingerprint"),
            F.count("digest").alias("data_lines"),
            F.bool_or("right_header").alias("headed"),
        )
        .filter(F.col("headed") & (F.col("data_lines") > 0))
    )
    originals = files.groupBy("fingerprint").agg(
        F.min("file_name").alias("original_file")
    )
    return (
        lookup_join(files, originals, on=["fingerprint"])
        .filter(F.col("file_name") != F.col("original_file"))
        .select("feed", "file_name", "original_file", "data_lines")
    )


def _hash_valid_records(delivery: Delivery, archive: DataFrame) -> DataFrame:
    is_valid = (F.col("line_no") > 1) & F.isnull("fault")
    return parse_lines(archive, delivery.table).select(
        F.lit(delivery.feed).alias("feed"),
        "file_name",
        F.when(is_valid, F.md5(F.to_json("record"))).alias("digest"),
        ((F.col("line_no") == 1) & is_header("line_text", delivery.table)).alias(
            "right_header"
        ),
    )
