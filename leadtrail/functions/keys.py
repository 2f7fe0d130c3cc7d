"""Dimension key formats for the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key formats: ch_web, p_loan, 20250131.
CHANNEL_PREFIX = "ch_"
PRODUCT_PREFIX = "p_"
DATE_ID_FORMAT = "yyyyMMdd"


def channel_id(channel: Column | str = "channel") -> Column:
    """Return the channel dimension key for a channel."""
    return F.concat(F.lit(CHANNEL_PREFIX), channel)


def product_id(family: Column | str = "product_family") -> Column:
    """Return the product dimension key for a product family."""
    return F.concat(F.lit(PRODUCT_PREFIX), family)


def date_id(day: Column | str) -> Column:
    """Return the date dimension key for a date. Keys sort in date order."""
    return F.date_format(day, DATE_ID_FORMAT)


def date_id_of(day: date) -> str:
    """Return the date dimension key for a Python date."""
    return day.isoformat().replace("-", "")


def date_from_key(key: Column | str) -> Column:
    """Parse a date dimension key into a date."""
    return F.to_date(key, DATE_ID_FORMAT)
