"""Persisted watermarks that track how far an incremental job has read its feeds.

A load's bounds are recorded before it runs, and it is marked as done afterwards. An interrupted
load is retried with the same number and bounds. Each load writes only to paths derived from its
number, so retries are idempotent.

A watermark alone would miss rows that become visible after it has passed them: a change with a
lower id, or an event from the upstream load that was being read. The ids of all applied rows are
therefore stored too, and the next load picks up late arrivals even if the watermark is unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadtrail.functions.frames import union_by_name
from leadtrail.session import cached, sized_for
from leadtrail.sources.catalog import CUSTOMER_CHANGES
from leadtrail.sources.feeds import deduplicate_feed
from leadtrail.sources.files import Folder, child
from leadtrail.sources.tables import LogTable, Table, load_id

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Watermark:
    """A position in the feeds: a load timestamp for events and a log offset for customer changes.

    ``None`` precedes all other positions. Naive timestamps are treated as UTC.
    """

    loaded_at: datetime | None = None
    change_id: int | None = None

    def __post_init__(self) -> None:
        if self.loaded_at and not self.loaded_at.tzinfo:
            object.__setattr__(
                self, "loaded_at", self.loaded_at.replace(tzinfo=timezone.utc)
            )

    def advanced_to(self, other: Watermark) -> Watermark:
        """Return the later of the two positions for each feed. A watermark never decreases."""
        pairs = (self.loaded_at, other.loaded_at), (self.change_id, other.change_id)
        return Watermark(
            *(max((x for x in pair if x is not None), default=None) for pair in pairs)
        )

    def to_json(self) -> str:
        """Serialize the watermark to JSON."""
        loaded_at = self.loaded_at and self.loaded_at.isoformat()
        return json.dumps({"loaded_at": loaded_at, "change_id": self.change_id})

    @classmethod
    def from_json(cls, text: str) -> Watermark:
        """Deserialize a watermark produced by :meth:`to_json`."""
        payload = json.loads(text)
        loaded_at = payload["loaded_at"] and datetime.fromisoformat(
            payload["loaded_at"]
        )
        return cls(loaded_at, payload["change_id"])


@dataclass(frozen=True)
class IncrementalLoad:
    """A numbered load covering the watermark range ``(after, until]``."""

    number: int
    after: Watermark
    until: Watermark

    def covers(self, column: str) -> Column:
        """Return a predicate for rows whose ``loaded_at`` or ``change_id`` is in range."""
        after = getattr(self.after, column)
        until = getattr(self.until, column)
        if until is None:
            return F.lit(False)
        upper_filter = F.col(column) <= F.lit(until)
        return (
            upper_filter
            if after is None
            else upper_filter & (F.col(column) > F.lit(after))
        )

    def rows_of(self, spark: SparkSession, feed: Table, feed_root: str) -> DataFrame:
        """Read the candidate rows for this load. Rows with a null position are in every load.

        A feed is not read until the watermark has a position for it.
        """
        column = "change_id" if feed == CUSTOMER_CHANGES else "loaded_at"
        if getattr(self.until, column) is None:
            return feed.empty(spark)
        last_ts = self.after.loaded_at
        lookback_load = IncrementalLoad(
            self.number,
            Watermark(last_ts and last_ts - timedelta(microseconds=1)),
            self.until,
        )
        return feed.read(spark, feed_root).filter(
            lookback_load.covers(column) | F.isnull(column)
        )


def split_into_loads(num_loads: int, *feeds: DataFrame) -> list[IncrementalLoad]:
    """Split entire event feeds and change logs into ``num_loads`` loads with equal-width ranges."""
    null_long = F.lit(None).cast("long")
    positions = union_by_name(
        feed.select(
            (
                F.unix_micros("loaded_at") if "loaded_at" in feed.columns else null_long
            ).alias("time"),
            (F.col("change_id") if "change_id" in feed.columns else null_long).alias(
                "log"
            ),
        )
        for feed in feeds
    )
    min_max = positions.agg(
        F.min("time"), F.max("time"), F.min("log"), F.max("log")
    ).collect()[0]

    def split_range(low: int | None, high: int | None) -> list[int | None]:
        if low is None or high is None:
            return [None] * num_loads
        return [
            low + (high - low) * step // num_loads for step in range(1, num_loads + 1)
        ]

    watermarks = [Watermark()] + [
        Watermark(
            None if micros is None else _EPOCH + timedelta(microseconds=micros),
            change_id,
        )
        for micros, change_id in zip(
            split_range(*min_max[:2]), split_range(*min_max[2:])
        )
    ]
    return [
        IncrementalLoad(number, *bounds)
        for number, bounds in enumerate(pairwise(watermarks), start=1)
    ]


def get_high_watermark(*feeds: DataFrame) -> Watermark:
    """Return the highest position in the feeds."""
    return split_into_loads(1, *feeds)[0].until


class LoadLedger:
    """Tracks the loads applied to the table at ``table_path``. Stored in the table's directory."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._path = child(table_path, "_loads")
        self._folder = Folder(spark, self._path)

    def has_loads(self) -> bool:
        """Return whether any load has been started."""
        return self._folder.has(_plan_file_name(1))

    def is_interrupted(self) -> bool:
        """Return whether a load has been started but not completed."""
        return self._folder.has(_plan_file_name(self._last_done() + 1))

    def last_load(self) -> IncrementalLoad | None:
        """Return the last completed load, if any."""
        number = self._last_done()
        return self._load(number) if number else None

    def watermark(self) -> Watermark:
        """Return the watermark of the last completed load."""
        return self._reached_by(self._last_done())

    def continued_by(self, load: IncrementalLoad, load_offset: int) -> IncrementalLoad:
        """Rebase onto this ledger a ``load`` from a job started after ``load_offset`` loads."""
        start = self._reached_by(load_offset)
        bounds = start.advanced_to(load.after), start.advanced_to(load.until)
        return IncrementalLoad(load_offset + load.number, *bounds)

    def advance(
        self,
        until: Watermark,
        apply: Callable[[IncrementalLoad], None],
        is_due: Callable[[], bool] = lambda: False,
    ) -> None:
        """Retry any interrupted load, then load up to ``until`` if it is newer or ``is_due()``."""
        if self.is_interrupted():
            self._run(self._last_done() + 1, apply)
        number = self._last_done() + 1
        watermark = self.watermark()
        if watermark.advanced_to(until) != watermark or is_due():
            self._folder.create(
                _plan_file_name(number), watermark.advanced_to(until).to_json()
            )
            self._run(number, apply)

    def catch_up(
        self,
        feed_root: str,
        feeds: Sequence[Table],
        until: Watermark,
        apply: Callable[..., None],
        is_due: Callable[[], bool] | None = None,
    ) -> None:
        """Run :meth:`advance`, calling ``apply`` with the load number and each feed's new rows."""

        def apply_new_rows(load: IncrementalLoad) -> None:
            with ExitStack() as stack:
                new_dfs = [
                    stack.enter_context(self.new_rows(load, x, feed_root))
                    for x in feeds
                ]
                apply(load.number, *new_dfs)

        self.advance(
            until,
            apply_new_rows,
            is_due or partial(self.has_stragglers, feed_root, *feeds),
        )

    def has_stragglers(self, feed_root: str, *feeds: Table) -> bool:
        """Return whether any feed has unapplied late-arriving rows at or below the watermark."""
        probe_load = IncrementalLoad(
            self._last_done() + 1, self.watermark(), self.watermark()
        )
        late_dfs = (
            self._unapplied(
                probe_load, x, probe_load.rows_of(self._spark, x, feed_root)
            )
            for x in feeds
        )
        return not all(df.isEmpty() for df in late_dfs)

    def take_over(self, source: LoadLedger, feed: Table) -> None:
        """Initialize a copied table's empty ledger with the completed loads of ``source``."""
        if source.last_load():
            ids_table = _get_ids_table(feed)
            ids_table.append(
                ids_table.read(self._spark, source._path),
                self._path,
                load_id("feed", 0),
            )
        for number in range(1, source._last_done() + 1):
            self._folder.create(
                _plan_file_name(number), source._reached_by(number).to_json()
            )
            self._folder.touch(_done_marker_name(number))

    @contextmanager
    def new_rows(
        self, load: IncrementalLoad, feed: Table, feed_root: str
    ) -> Iterator[DataFrame]:
        """Yield the records or changes first seen in ``load``, validated and deduplicated.

        Their ids are persisted, so duplicates are detected even after the feed drops the original.
        """
        validated_df = feed.enforce_required(load.rows_of(self._spark, feed, feed_root))
        rows = self._unapplied(load, feed, validated_df)
        with (
            sized_for(self._spark, validated_df),
            cached(
                rows.distinct() if feed == CUSTOMER_CHANGES else deduplicate_feed(rows)
            ) as new_df,
        ):
            _get_ids_table(feed).append(
                new_df, self._path, load_id("feed", load.number)
            )
            yield new_df

    def _unapplied(
        self, load: IncrementalLoad, feed: Table, rows: DataFrame
    ) -> DataFrame:
        ids_table = _get_ids_table(feed)
        if (
            load.number == 1
            or not Folder(self._spark, ids_table.path(self._path)).exists()
        ):
            return rows
        # Ids increase over time, so the lower bound lets the scan skip most earlier loads' files.
        (key,) = ids_table.columns
        applied_ids = (
            ids_table.read_with_load_id(self._spark, self._path)
            .filter(F.col("load_id") < load_id("feed", load.number))
            .filter(F.col(key) >= rows.select(F.min(key)).scalar())
        )
        return rows.join(applied_ids, key, "left_anti")

    def _run(self, number: int, apply: Callable[[IncrementalLoad], None]) -> None:
        apply(self._load(number))
        self._folder.touch(_done_marker_name(number))

    def _load(self, number: int) -> IncrementalLoad:
        return IncrementalLoad(
            number, self._reached_by(number - 1), self._reached_by(number)
        )

    def _last_done(self) -> int:
        return self._folder.count("*.done")

    def _reached_by(self, number: int) -> Watermark:
        return (
            Watermark.from_json(self._folder.read(_plan_file_name(number)))
            if number
            else Watermark()
        )


def _plan_file_name(number: int) -> str:
    return f"{number:09d}.json"


def _done_marker_name(number: int) -> str:
    return f"{number:09d}.done"


def _get_ids_table(feed: Table) -> LogTable:
    return LogTable(f"{feed.name}_ids", StructType([feed.schema[0]]))
