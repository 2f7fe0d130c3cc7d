"""Read and write CSV in the delivery format with a lossless round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

# The delivery format: UTF-8, a header row, quotes escaped by doubling, UTC timestamps in seconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so keep them small.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files. Nulls become empty fields and empty strings ``""``."""
    (
        df.select(*[_format_for_csv(field) for field in df.schema])
        .write.mode("overwrite")
        .options(maxRecordsPerFile=RECORDS_PER_FILE, **CSV_OPTIONS)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read trusted CSV files, failing on a malformed record or an unexpected header.

    Without a ``schema``, columns are strings named by the header, which must match across files.
    Use :mod:`leadtrail.sources.deliveries` for untrusted files.
    """
    # Spark reads any value equal to nullValue as null. With a random sentinel that never occurs,
    # only unquoted empty fields become null and empty strings are preserved.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.options(multiLine=True, **strict_options, **CSV_OPTIONS).csv(
        path, schema=schema
    )


def _format_for_csv(field: StructField) -> Column:
    """Cast decimals to strings, since the CSV writer uses scientific notation for small values."""
    column = F.col(field.name)
    is_decimal = isinstance(field.dataType, DecimalType)
    return column.try_cast("string").alias(field.name) if is_decimal else column
