"""Aggregates and ratios shared across reports.

Monetary amounts are ``decimal(38,9)`` and are only added with ``sum``: at that precision Spark's
``+`` and ``*`` reduce the scale and round off the last decimal places.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from leadtrail.domain import is_event_type

MONEY = DecimalType(38, 9)
ACTIVITY_MEASURES = ("impressions", "clicks", "leads", "cost")


def total(column: Column | str) -> Column:
    """Sum ``column``, preserving its type and returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [total(column).alias(column) for column in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def activity_aggregates() -> list[Column]:
    """Return aggregates for marketing events: impression, click and lead counts, and total cost."""
    return [
        F.count_if(is_event_type("impression")).alias("impressions"),
        F.count_if(is_event_type("click")).alias("clicks"),
        F.count_if(is_event_type("lead")).alias("leads"),
        total("cost").alias("cost"),
    ]


def _as_double(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("double")
