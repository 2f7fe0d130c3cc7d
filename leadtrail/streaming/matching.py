"""Streaming attribution of account openings to preceding leads, with out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadtrail.domain import ACCOUNT_OPENED, is_event_type
from leadtrail.functions.dates import time_bucket
from leadtrail.functions.frames import union_by_name
from leadtrail.functions.skew import lookup_join
from leadtrail.operators.attribution import deduplicate_leads, match_openings_to_leads
from leadtrail.session import cached
from leadtrail.sources.catalog import (
    LONG,
    RAW_MARKETING,
    RAW_PRODUCTS,
    TEXT,
    TIME,
    nullable_fields,
)
from leadtrail.sources.files import Folder, child
from leadtrail.sources.tables import Table
from leadtrail.sources.upserts import UpsertTable
from leadtrail.streaming.runner import AVAILABLE_NOW, Inbox, RunOptions, start

_MATCHES = Table(
    "account_lead_matches",
    StructType(
        nullable_fields(
            customer_id=TEXT,
            opened_ts=TIME,
            lead_ts=TIME,
            campaign_id=TEXT,
            channel_id=TEXT,
        )
    ),
)

# Every lead and opening received so far. Openings are the rows with a null campaign_id.
_SEEN = Table(
    "account_lead_events",
    StructType(
        nullable_fields(customer_id=TEXT, event_ts=TIME, campaign_id=TEXT, channel=TEXT)
        + nullable_fields(period=LONG, load=LONG)
    ),
)
_BUCKET_OFFSETS = [-1, 0, 1]


class AccountLeadMatchStream:
    """Maintains a table under ``root`` of each opening's latest lead in the look-back window.

    A stream-stream join would pair every lead of a shared id with every opening and could not
    retract a match. Instead, each micro-batch recomputes matches for the openings it could affect.
    """

    def __init__(
        self, spark: SparkSession, root: str, look_back_hours: int = 360
    ) -> None:
        self._spark = spark
        self._root = root
        self._look_back_hours = look_back_hours
        self.table = UpsertTable(
            spark, root, _MATCHES, key=["customer_id", "opened_ts"]
        )

    def start(
        self,
        marketing_inbox: Inbox,
        product_inbox: Inbox,
        run: RunOptions = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start or resume the query. A better lead updates a match, however late it arrives."""
        leads = marketing_inbox.stream(self._spark, RAW_MARKETING).filter(
            is_event_type("lead")
        )
        openings = product_inbox.stream(self._spark, RAW_PRODUCTS).filter(
            ACCOUNT_OPENED.matches()
        )
        events = union_by_name([leads, openings]).select(*_SEEN.columns[:-2])
        return start(events, self._store, self.table.path, run)

    def _store(self, load_number: int, batch_df: DataFrame) -> None:
        period = time_bucket("event_ts", self._look_back_hours * 3600)
        with cached(
            batch_df.distinct().withColumns(
                {"period": period, "load": F.lit(load_number)}
            )
        ) as new_events:
            writer = new_events.write.partitionBy("period", "load").mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                _SEEN.path(self._root)
            )
            with cached(self._nearby(new_events)) as nearby_events:
                is_opening = F.isnull("campaign_id")
                openings = nearby_events.filter(
                    is_opening & F.col("affected")
                ).distinct()
                leads = deduplicate_leads(nearby_events.filter(~is_opening))
                self.table.write(
                    load_number,
                    match_openings_to_leads(openings, leads, self._look_back_hours),
                )

    def _nearby(self, new_events: DataFrame) -> DataFrame:
        """Read the stored events relevant to ``new_events`` without listing other partitions.

        Each period is as long as the look-back window, so an event can affect openings in its own
        period and the next, and their leads are at most one period earlier.
        """
        lookup_keys = (
            new_events.select(
                "customer_id",
                "period",
                F.explode(F.lit(_BUCKET_OFFSETS)).alias("offset"),
            )
            .groupBy("customer_id", (F.col("period") + F.col("offset")).alias("period"))
            .agg(F.bool_or(F.col("offset") >= 0).alias("affected"))
        )
        spark = new_events.sparkSession
        base_path = _SEEN.path(self._root)
        periods = [
            row.period
            for row in new_events.select("period").dropna().distinct().collect()
        ]
        partitions = {
            f"period={period + offset}"
            for period in periods
            for offset in _BUCKET_OFFSETS
        }
        paths = [
            child(base_path, name)
            for name in partitions
            if Folder(spark, base_path).has(name)
        ]
        stored_events = (
            spark.read.schema(_SEEN.schema)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return lookup_join(
            stored_events.drop("load"), lookup_keys, on=["customer_id", "period"]
        )
