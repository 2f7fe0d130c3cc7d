"""The five dimensions of the star schema. Members come directly from RAW, without cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtrail.functions.dates import utc_date, week_number
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.keys import channel_id, date_id, product_id
from leadtrail.sources.catalog import DIM_CUSTOMER


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per source customer row, including duplicate ids."""
    return customers.select(*DIM_CUSTOMER.columns)


def dim_campaign(marketing: DataFrame) -> DataFrame:
    """Return one row per campaign, keeping the smallest source so rebuilds are deterministic."""
    # min() on a string would sort all events, so hash-aggregate to a few distinct pairs first.
    pairs = marketing.select("campaign_id", "source").distinct()
    source_rank = F.row_number().over(
        Window.partitionBy("campaign_id").orderBy("source")
    )
    return (
        pairs.withColumn("place", source_rank).filter(F.col("place") == 1).drop("place")
    )


def dim_channel(marketing: DataFrame) -> DataFrame:
    """Return one row per channel."""
    return (
        marketing.select("channel")
        .distinct()
        .select(channel_id().alias("channel_id"), "*")
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per product family."""
    families = products.select("product_family").distinct()
    return families.select(product_id().alias("product_id"), "*")


def dim_date(customers: DataFrame, *event_tables: DataFrame) -> DataFrame:
    """Return one row per distinct customer creation or event date. Gaps are not filled."""
    return build_date_dimension(
        customers.select("created_date"),
        *(events.select(utc_date("event_ts")) for events in event_tables),
    )


def build_date_dimension(*date_dfs: DataFrame) -> DataFrame:
    """Build date dimension rows for the dates in the given single-column DataFrames."""
    dates = union_by_name(df.toDF("date") for df in date_dfs).distinct().dropna()
    return dates.select(
        date_id("date").alias("date_id"),
        "date",
        F.month("date").cast("long").alias("month"),
        F.year("date").cast("long").alias("year"),
        week_number("date").alias("week"),
    )
