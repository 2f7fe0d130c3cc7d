"""Deduplicate at-least-once event feeds so that each record is processed exactly once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_feed(feed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep each record's earliest delivery, computing ``extra_aggs`` over all its deliveries."""
    value_cols = [column for column in feed_df.columns if column != "record_id"]
    earliest = F.min_by(F.struct(*value_cols), "loaded_at").alias("_earliest")
    deduped_df = feed_df.groupBy("record_id").agg(earliest, *extra_aggs)
    return deduped_df.select("record_id", "_earliest.*", *deduped_df.columns[2:])


def union_with_feed(
    events_df: DataFrame, feed_df: DataFrame, after: datetime | None = None
) -> DataFrame:
    """Union a RAW event table with the deduplicated feed.

    If ``after`` is given, include only feed records first loaded after that time.
    """
    deduped_df = deduplicate_feed(feed_df)
    if after is not None:
        deduped_df = deduped_df.filter(F.col("loaded_at") > F.lit(after))
    return events_df.unionByName(deduped_df.select(*events_df.columns))
