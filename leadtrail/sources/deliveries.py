"""Read delivered CSV files line by line and validate each line against a RAW schema.

Spark's CSV reader does not report which line failed or why, ignores nullability and accepts
values such as ``1e3``. Deliveries are therefore read as text and validated with column expressions.
Multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from leadtrail.functions.frames import any_of, alias_columns
from leadtrail.functions.measures import MONEY
from leadtrail.session import materialize_to_parquet
from leadtrail.sources import catalog
from leadtrail.sources.catalog import DATE, LONG, TEXT, TIME
from leadtrail.sources.tables import LogTable, Table

# Rejection reasons. Only a line's first error is reported; a bad header rejects the whole file.
PARSE_ERRORS = ("wrong_field_count", "missing_required", "bad_value")
BAD_HEADER = "bad_header"

# The required text format for each data type in a delivery.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    MONEY: r"-?[0-9]{1,29}(\.[0-9]{1,9})?",
}

# Matches a quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers
# keep long fields from overflowing the regex engine's stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

_LINES_SCHEMA = StructType(
    catalog.required_fields(file_name=TEXT, line_no=LONG, line_text=TEXT)
)
_REJECTED_LINES_SCHEMA = StructType(
    _LINES_SCHEMA.fields + catalog.required_fields(reason=TEXT)
)

# A reader for one storage format of delivered files, with the same interface as read_lines.
LineReader = Callable[[SparkSession, str | Sequence[str], Table], DataFrame]


@dataclass(frozen=True)
class Delivery:
    """A CSV feed and its target RAW table."""

    feed: str
    table: Table

    @property
    def archive(self) -> Table:
        """The archive table that stores this feed's original files, one row per line."""
        return Table(f"{self.feed}_csv_lines", _LINES_SCHEMA)

    @property
    def quarantine(self) -> LogTable:
        """The quarantine table for rejected lines, stored alongside the RAW table."""
        return LogTable(f"{self.table.name}_quarantine", _REJECTED_LINES_SCHEMA)


CUSTOMER_DELIVERY = Delivery("customer", catalog.RAW_CUSTOMERS)
MARKETING_DELIVERY = Delivery("marketing", catalog.RAW_MARKETING)
PRODUCT_DELIVERY = Delivery("product", catalog.RAW_PRODUCTS)
DELIVERIES = (CUSTOMER_DELIVERY, MARKETING_DELIVERY, PRODUCT_DELIVERY)


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], table: Table
) -> DataFrame:
    """Read the UTF-8 files under ``paths`` as rows of file_name, line_no, line_text and ``headed``.

    ``headed`` is true if line 1 of the file is the table's header, ignoring any byte-order mark.
    Files of any size are read in blocks. A first pass counts the lines in each block, so that
    line numbers can be assigned within each input partition.
    """
    block_keys = ["file_name", "block"]
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    read_order = F.col("read_order")
    file_window = Window.partitionBy("file_name").orderBy("block")
    starts_with_header = F.min(
        F.when(is_header("line_text", table), read_order)
    ).eqNullSafe(F.min(read_order))
    block_offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(
            F.count("*").alias("lines"),
            F.max(read_order).alias("last"),
            starts_with_header.alias("ok"),
        )
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - F.col("last")).alias("shift"),
            F.first("ok").over(file_window).alias("headed"),
        )
    )
    return lines_df.join(materialize_to_parquet(block_offsets_df), block_keys).select(
        "file_name",
        (read_order + F.col("shift")).alias("line_no"),
        "line_text",
        "headed",
    )


def strip_carriage_return(line_col: str) -> Column:
    """Remove a single trailing carriage return, if present."""
    line = F.col(line_col)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_header(line_col: str, table: Table) -> Column:
    """Check whether the line lists exactly the table's column names, in order."""
    return strip_carriage_return(line_col) == ",".join(table.columns)


def is_blank(line_col: str) -> Column:
    """Check whether the line is empty or contains only a carriage return."""
    return F.col(line_col).isin("", "\r")


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Add a typed ``record`` struct and a ``fault`` error code, which is null for valid lines.

    Empty fields, quoted or not, become null. Values are not trimmed and categories are not checked.
    """
    fields = F.col("_fields")
    raw_values = {
        name: _unquote(F.get(fields, index)) for index, name in enumerate(table.columns)
    }
    raw_record = F.col("_texts")
    record = F.col("record")
    parsed_values = {
        field.name: _parse_value(raw_record[field.name], field.dataType)
        for field in table.schema
    }

    wrong_field_count = fields.isNull() | (F.size(fields) != len(table.columns))
    missing_required = any_of(
        raw_record[field.name].isNull() for field in table.schema if not field.nullable
    )
    bad_value = any_of(
        raw_record[name].isNotNull() & record[name].isNull() for name in table.columns
    )
    error_checks = zip((wrong_field_count, missing_required, bad_value), PARSE_ERRORS)
    return (
        lines_df.withColumn("_line", strip_carriage_return("line_text"))
        .withColumn("_fields", _split_fields(F.col("_line")))
        .withColumn("_texts", F.struct(*alias_columns(raw_values)))
        .withColumn("record", F.struct(*alias_columns(parsed_values)))
        .withColumn(
            "fault",
            F.coalesce(
                *[F.when(condition, error) for condition, error in error_checks]
            ),
        )
        .drop("_line", "_fields", "_texts")
    )


def validate_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Validate the output of :func:`read_lines`, skipping blank lines and valid headers.

    Cache the result before splitting it with :func:`accepted` and :func:`get_rejected_lines`.
    """
    has_valid_header = F.col("headed")
    candidates_df = lines_df.filter(
        ~is_blank("line_text") & ~(has_valid_header & (F.col("line_no") == 1))
    )
    reason = F.when(has_valid_header, F.col("fault")).otherwise(BAD_HEADER)
    return parse_lines(candidates_df, table).select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        "record.*",
    )


def accepted(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.filter(F.isnull("reason")).select(*table.columns)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return each rejected line's original text, file name, line number and rejection reason."""
    return validated_df.filter(F.isnotnull("reason")).select(
        *_REJECTED_LINES_SCHEMA.fieldNames()
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_value(raw_value: Column, data_type: DataType) -> Column:
    """Cast ``raw_value`` to ``data_type``. Return null if its format or value is invalid."""
    if data_type == TEXT:
        return raw_value
    normalized = F.concat(raw_value, F.lit("Z")) if data_type == TIME else raw_value
    return F.when(
        raw_value.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z"),
        normalized.try_cast(data_type),
    )
