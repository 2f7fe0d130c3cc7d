"""Keyed, merge-on-read Parquet tables in which each load writes only the rows that it changes.

Parquet files are immutable, and rewriting a customer-sized table for every load would cost as
much as a rebuild. Instead, each load writes its changed rows to its own directory, and readers
merge them with the latest snapshot::

    <root>/<name>/snapshot-000000000/    all rows as of load 0
    <root>/<name>/changes-000000001/     the rows that load 1 inserted, updated or deleted

A directory becomes visible once it has a commit marker. A load reads only the directories of
earlier loads and writes only its own, so retries are idempotent. Only the last load can be rerun,
and each table must be written by a single job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from leadtrail.functions.skew import lookup_join
from leadtrail.session import cached, get_shuffle_partitions, sized_for, small_tasks
from leadtrail.sources.catalog import LONG, nullable_fields
from leadtrail.sources.files import Folder, child
from leadtrail.sources.tables import BucketedTable, Table

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMMITTED = "_COMMITTED"
_BUCKETS = "_BUCKETS"
_METADATA_FIELDS = nullable_fields(_load=LONG, _deleted=BooleanType())


class UpsertTable:
    """A table in which a change replaces or deletes all rows with the same ``key``.

    Keys are unique and nullable by default. With ``keys_repeat``, the initial rows may contain
    duplicate keys but no null keys. Loads are numbered from 1. Every ``snapshot_every`` loads, the
    changes are compacted into a new snapshot, which bounds the read cost.

    A ``bucketed`` table partitions its snapshots by a hash of the first key column, so a small
    load reads few files. The bucket count is fixed at the first session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        key: Sequence[str],
        keys_repeat: bool = False,
        snapshot_every: int = 24,
        bucketed: bool = False,
    ) -> None:
        self.path = child(root, table.name)
        self._spark = spark
        self._table = table
        self._key = list(key)
        self._keys_repeat = keys_repeat
        self._snapshot_every = snapshot_every
        self._bucketed = bucketed
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return any(self._committed().values())

    def last_load(self) -> int:
        """Return the number of the last committed load, or 0 if there is none."""
        return max(
            (load for loads in self._committed().values() for load in loads), default=0
        )

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot. Without this call the table starts empty."""
        if self.exists():
            raise FileExistsError(self.path)
        self._commit(rows.select(*self._table.columns), _SNAPSHOT, 0)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to load number ``before``.

        If ``only``, a DataFrame with the key columns, is given, the scan is filtered to its keys.
        """
        can_prune = self._bucketed and only is not None
        return self._read(
            before, only, self._layout().buckets_of(only) if can_prune else None
        )

    def publish(
        self, table: Table, root: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Materialize the current rows to the plain ``table``, applying a per-key ``transform``.

        Only the buckets that have changed since the last call are written.
        """
        layout = self._layout(table)
        last_load = self.last_load()
        target_dir = Folder(self._spark, table.path(root))
        marker_prefix = f"_PUBLISHED-{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}-"
        last_published = max(
            (
                int(name[len(marker_prefix) :])
                for name in target_dir.names(f"{marker_prefix}*")
            ),
            default=-1,
        )
        pending_loads = list(range(last_published + 1, last_load + 1))
        if last_published > last_load or not set(pending_loads) <= set(
            self._committed()[_CHANGES]
        ):
            with self._sized(None):
                layout.write(transform(self.read()), root)
        elif pending_loads and (
            buckets := layout.buckets_of(self._changes(pending_loads))
        ):
            with self._sized(buckets), cached(
                transform(self._read(None, None, buckets))
            ) as rows:
                layout.replace_buckets(rows, root, buckets)
        target_dir.touch(f"{marker_prefix}{last_load}")

    def write(self, load: int, rows: DataFrame, deleted: Column | None = None) -> None:
        """Commit a load's changes, one row per key. Rows matching ``deleted`` delete their key."""
        last_load = self.last_load()
        if load not in (last_load, last_load + 1):
            raise ValueError(
                f"{self.path} is at load {last_load} and cannot take load {load}"
            )
        changes = rows.select(
            *self._table.columns,
            F.lit(load).cast("long").alias("_load"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )
        self._commit(changes.hint("rebalance"), _CHANGES, load)
        if (
            load % self._snapshot_every == 0
            and load not in self._committed()[_SNAPSHOT]
        ):
            self._commit(self.read(before=load + 1), _SNAPSHOT, load)

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by readers or by a rerun of the last load.

        The table never deletes them; that is left to the owner's retention policy.
        """
        loads = self._committed()
        last_load = self.last_load()
        snapshot_load = max(
            (load for load in loads[_SNAPSHOT] if load < last_load), default=-1
        )
        return [
            *(
                self._location(_SNAPSHOT, load)
                for load in loads[_SNAPSHOT]
                if load < snapshot_load
            ),
            *(
                self._location(_CHANGES, load)
                for load in loads[_CHANGES]
                if load <= snapshot_load
            ),
        ]

    def _read(
        self, before: int | None, only: DataFrame | None, buckets: list[int] | None
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if only is None else self._filter(rows, only, "left_semi")

        loads = self._committed(before)
        snapshot_load = max(loads[_SNAPSHOT], default=-1)
        change_loads = [load for load in loads[_CHANGES] if load > snapshot_load]
        snapshot = self._table.empty(self._spark)
        if loads[_SNAPSHOT]:
            snapshot = filter_by_keys(self._snapshot(snapshot_load, buckets))
        if not change_loads:
            return snapshot

        changes = self._changes(change_loads)
        if buckets is not None:
            changes = changes.filter(self._layout().bucket().isin(buckets))
        changes = filter_by_keys(changes)
        latest = self._latest(changes) if len(change_loads) > 1 else changes
        return self._filter(snapshot, changes, "left_anti").unionByName(
            latest.filter(~F.col("_deleted")).select(*self._table.columns)
        )

    def _sized(self, buckets: list[int] | None) -> AbstractContextManager[None]:
        latest = sorted(self._committed()[_SNAPSHOT])[-1:]
        return sized_for(
            self._spark, *[self._snapshot(load, buckets) for load in latest]
        )

    def _layout(self, table: Table | None = None) -> BucketedTable:
        if not self._folder.has(_BUCKETS):
            self._folder.create(_BUCKETS, str(get_shuffle_partitions(self._spark)))
        table = table or self._table
        num_buckets = int(self._folder.read(_BUCKETS))
        return BucketedTable(table.name, table.schema, self._key[0], num_buckets)

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = F.struct(
            *[column for column in changes.columns if column not in self._key]
        )
        latest = changes.groupBy(*self._key).agg(
            F.max_by(values, "_load").alias("_latest")
        )
        return latest.select(*self._key, "_latest.*")

    def _filter(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self._keys_repeat:
            return lookup_join(rows, keys, how, self._key).select(*rows.columns)
        return rows.join(
            keys, [rows[name].eqNullSafe(keys[name]) for name in self._key], how
        )

    def _committed(self, before: int | None = None) -> dict[str, list[int]]:
        loads: dict[str, list[int]] = {_SNAPSHOT: [], _CHANGES: []}
        for name in self._folder.folders_holding(_COMMITTED):
            kind, number = name.split("-")
            if before is None or int(number) < before:
                loads[kind].append(int(number))
        return loads

    def _commit(self, rows: DataFrame, kind: str, load: int) -> None:
        with small_tasks(self._spark):
            if self._bucketed and kind == _SNAPSHOT:
                self._layout().store_in(rows, self._location(kind, load))
            else:
                rows.write.mode("overwrite").parquet(self._location(kind, load))
        Folder(self._spark, self._location(kind, load)).touch(_COMMITTED)

    def _snapshot(self, load: int, buckets: list[int] | None) -> DataFrame:
        path = self._location(_SNAPSHOT, load)
        if self._bucketed:
            return self._layout().scan(self._spark, path, buckets)
        return self._spark.read.schema(self._table.schema).parquet(path)

    def _changes(self, loads: list[int]) -> DataFrame:
        paths = [self._location(_CHANGES, load) for load in loads]
        schema = StructType(self._table.schema.fields + _METADATA_FIELDS)
        return self._spark.read.schema(schema).parquet(*paths)

    def _location(self, kind: str, load: int) -> str:
        return child(self.path, f"{kind}-{load:09d}")
