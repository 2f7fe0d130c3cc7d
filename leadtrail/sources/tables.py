"""Parquet tables with declared schemas. A table called NAME is stored at ``<root>/NAME.parquet``.

A table is replaced by writing the new version to a staging directory, ``<root>/_standby``, and
then swapping the two with renames, so a failed write leaves the table unchanged. The previous
version remains in the staging directory until the next replacement overwrites it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from leadtrail.functions.dates import day_start, utc_date
from leadtrail.functions.frames import any_of
from leadtrail.functions.keys import date_id_of
from leadtrail.session import (
    estimated_bytes,
    get_shuffle_partitions,
    clone_session,
    estimate_num_tasks,
)
from leadtrail.sources.files import Folder, child

# The load_id of the rows written by a table's last full overwrite.
INITIAL_LOAD = "initial"

_MIN_WRITE_TASKS = 8
_SUCCESS_MARKER = "_SUCCESS"
_STAGING = "_standby"
# Temporary location of the old version while the new one is swapped in.
_BACKUP = "_leaving"
# Only Spark's DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class MissingValueError(ValueError):
    """Raised when a required column contains a null."""


def table_path(root: str, name: str) -> str:
    """Return the path of table ``name`` under ``root``."""
    return child(root, f"{name}.parquet")


def replace_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Replace an entire table, using the schema of ``rows``, and return the stored rows."""
    return Table(name, rows.schema).replace(rows, root)


def load_id(source: str, number: int) -> str:
    """Return the id of a source's numbered load. Ids from the same source sort in load order."""
    return f"{source}-{number:09d}"


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Non-nullable fields are its required columns."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    def columns_of(self, data_type: DataType) -> list[str]:
        """Return the names of the columns of type ``data_type``."""
        return [field.name for field in self.schema if field.dataType == data_type]

    def path(self, root: str) -> str:
        """Return the table's path under ``root``."""
        return table_path(root, self.name)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan(spark, self.location(spark, root)).select(*self.columns)

    def location(self, spark: SparkSession, root: str) -> str:
        """Return the read path: :meth:`path`, or the backup if a swap stopped between renames."""
        backup = Folder(spark, self.path(child(root, _BACKUP)))
        is_swap_interrupted = (
            backup.exists() and not Folder(spark, self.path(root)).exists()
        )
        return backup.location if is_swap_interrupted else self.path(root)

    def row_count(self, spark: SparkSession, root: str) -> int:
        """Return the row count from the Parquet footers, without scanning any rows."""
        return self.read(
            clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS), root
        ).count()

    def expecting(self, row_count: int) -> Table:
        """Return this table with a maximum row count hint, so that writes can skip counting.

        The hint only sizes the write tasks of a clustered layout. It never limits the rows written.
        """
        return self

    def write(self, rows: DataFrame, root: str) -> None:
        """Replace the table, leaving it unchanged on failure. ``rows`` may be read from it."""
        with self.replacement(rows.sparkSession, root) as staging_root:
            self.overwrite(rows, staging_root)

    @contextmanager
    def replacement(self, spark: SparkSession, root: str) -> Iterator[str]:
        """Yield a staging root for :meth:`overwrite`, and swap the staged table in on success."""
        live, staging, backup = self._settle(spark, root)
        yield child(root, _STAGING)
        if live.exists():
            live.move_to(backup)
        staging.move_to(live)
        if backup.exists():
            backup.move_to(staging)

    def overwrite(self, rows: DataFrame, root: str) -> None:
        """Overwrite the table in place. Unlike :meth:`write`, a failure loses the existing data."""
        rows.select(*self.columns).write.mode("overwrite").parquet(self.path(root))

    def renew_standby(self, spark: SparkSession, root: str) -> None:
        """Overwrite the staging copy with the current rows, so older rows cannot be restored."""
        self._settle(spark, root)
        self.overwrite(self.read(spark, root), child(root, _STAGING))

    def replace(self, rows: DataFrame, root: str) -> DataFrame:
        """Replace the table using :meth:`write` and return the stored rows."""
        self.write(rows, root)
        return self.read(rows.sparkSession, root)

    def create_if_missing(self, spark: SparkSession, root: str) -> None:
        """Create an empty table unless its path already exists."""
        self._settle(spark, root)
        self.empty(spark).write.mode("ignore").parquet(self.path(root))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return spark.range(1).select(*null_cols).limit(0)

    def enforce_required(self, rows: DataFrame) -> DataFrame:
        """Return ``rows``, or raise :class:`MissingValueError` if a required value is null.

        Spark's readers ignore nullability, so jobs call this before they write anything. It is
        cheap on Parquet, where column statistics let the scan skip row groups without nulls.
        """
        required_cols = [field.name for field in self.schema if not field.nullable]
        null_counts = F.array(*[F.count_if(F.isnull(name)) for name in required_cols])
        counts = (
            rows.filter(any_of(map(F.isnull, required_cols)))
            .agg(null_counts)
            .collect()[0][0]
        )
        violations = [
            f"{count} in {name}" for name, count in zip(required_cols, counts) if count
        ]
        if violations:
            raise MissingValueError(
                f"{self.name} lacks required values: {', '.join(violations)}"
            )
        return rows

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def _settle(self, spark: SparkSession, root: str) -> list[Folder]:
        """Roll back or finish an interrupted swap. Return the live, staging and backup folders."""
        roots = root, child(root, _STAGING), child(root, _BACKUP)
        live, staging, backup = (
            Folder(spark, self.path(base_dir)) for base_dir in roots
        )
        if backup.exists():
            backup.move_to(staging if live.exists() else live)
        return [live, staging, backup]

    def _replace_partitions(
        self,
        writer: DataFrameWriter,
        keys: DataFrame,
        root: str,
        is_target: Callable[[str], bool],
    ) -> None:
        """Replace partitions matching ``is_target``. ``keys`` is the new rows' partition column."""
        spark, path, (column,) = keys.sparkSession, self.path(root), keys.columns
        self._refuse_unpartitioned(spark, root, column)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )

        # Dynamic overwrite skips existing partitions that have no new rows, so clear those here.
        written_partitions = {str(value) for (value,) in keys.distinct().collect()}
        for name in Folder(spark, path).names(f"{column}=*"):
            value = name.partition("=")[2]
            if is_target(value) and value not in written_partitions:
                _overwrite(
                    spark, self.empty(spark).drop(column).write, child(path, name)
                )

    def _refuse_unpartitioned(
        self, spark: SparkSession, root: str, column: str
    ) -> None:
        """Raise on unpartitioned data, which readers would ignore next to partition directories."""
        folder = self._settle(spark, root)[0]
        is_unpartitioned = folder.exists() and not folder.count(f"{column}=*")
        if is_unpartitioned and not self.read(spark, root).isEmpty():
            raise ValueError(f"{self.path(root)} is not partitioned by {column}")


class LogTable(Table):
    """A table appended to by load. Each load has its own partition, so retries are idempotent."""

    def overwrite(self, rows: DataFrame, root: str) -> None:
        """Reset the table with ``rows`` as its only load. The schema is stored even if empty."""
        super().overwrite(self.empty(rows.sparkSession), root)
        _overwrite(
            rows.sparkSession, self._writer(rows), self._load_path(root, INITIAL_LOAD)
        )

    def append(self, rows: DataFrame, root: str, load: str) -> None:
        """Append a load's rows, overwriting the output of any earlier attempt at that load."""
        self._refuse_unpartitioned(rows.sparkSession, root, "load_id")
        _overwrite(rows.sparkSession, self._writer(rows), self._load_path(root, load))

    def read_load(self, spark: SparkSession, root: str, load: str) -> DataFrame:
        """Read the rows of a single load."""
        return self._scan(spark, self._load_path(root, load)).select(*self.columns)

    def read_with_load_id(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table with all partition columns. Unpartitioned files are the initial load."""
        rows = self._scan(spark, self.location(spark, root))
        if "load_id" in rows.columns:
            return rows
        return rows.withColumn("load_id", F.lit(INITIAL_LOAD))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.columns).hint("rebalance").write

    def _load_path(self, root: str, load: str) -> str:
        return child(self.path(root), f"load_id={load}")


@dataclass(frozen=True)
class EventTable(LogTable):
    """An event log partitioned by UTC ``event_date``, each partition sorted by ``cluster_by``."""

    cluster_by: Sequence[str]
    expected_rows: int | None = None

    def expecting(self, row_count: int) -> EventTable:
        return replace(self, expected_rows=row_count)

    def read_dated(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table with its ``event_date`` and ``load_id`` columns."""
        rows = self.read_with_load_id(spark, root)
        event_date = (
            F.col("event_date")
            if "event_date" in rows.columns
            else utc_date("event_ts")
        )
        return rows.select(
            *self.columns, event_date.cast("date").alias("event_date"), "load_id"
        )

    def read_days(
        self, spark: SparkSession, root: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read events from ``start_date`` to ``end_date`` inclusive, pruning other partitions."""
        return (
            self.read_dated(spark, root)
            .filter(F.col("event_date").between(start_date, end_date))
            .filter(F.col("event_ts") >= day_start(start_date))
            .filter(F.col("event_ts") < day_start(end_date + timedelta(days=1)))
            .select(*self.columns)
        )

    def renew_standby(self, spark: SparkSession, root: str) -> None:
        """Copy to staging with one task per file, preserving the layout without a shuffle."""
        self._settle(spark, root)
        # Spark does not pack files into one task if the open cost equals the maximum split size.
        split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        writer = (
            self.read(
                clone_session(spark, {"spark.sql.files.openCostInBytes": split_size}),
                root,
            )
            .withColumn("event_date", utc_date("event_ts"))
            .sortWithinPartitions("event_date", *self.cluster_by)
            .write.partitionBy("event_date")
        )
        staging_root = child(root, _STAGING)
        Table.overwrite(self, self.empty(spark), staging_root)
        _overwrite(spark, writer, self._load_path(staging_root, INITIAL_LOAD))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        dated_df = rows.select(*self.columns, utc_date("event_ts").alias("event_date"))
        return _build_clustered_writer(
            dated_df, "event_date", self.cluster_by, self.expected_rows
        )


@dataclass(frozen=True)
class DailyTable(Table):
    """A fact table partitioned by ``date_id``, each partition sorted by ``cluster_by``."""

    cluster_by: Sequence[str]

    def is_partitioned(self, spark: SparkSession, root: str) -> bool:
        """Return whether the table has a success marker and at least one date partition."""
        folder = Folder(spark, self.path(root))
        return folder.has(_SUCCESS_MARKER) and folder.count("date_id=*") > 0

    def overwrite(self, rows: DataFrame, root: str) -> None:
        _overwrite(rows.sparkSession, self._writer(rows), self.path(root))

    def replace_days(
        self, rows: DataFrame, root: str, start_date: date, end_date: date
    ) -> None:
        """Overwrite the inclusive date range with ``rows``, leaving other partitions untouched."""
        start = date_id_of(start_date)
        end = date_id_of(end_date)
        date_ids = rows.select("date_id")
        self._replace_partitions(
            self._writer(rows), date_ids, root, lambda day: start <= day <= end
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return _build_clustered_writer(
            rows.select(*self.columns), "date_id", self.cluster_by
        )


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table partitioned by a hash ``bucket`` of its ``key``, so small lookups touch few files."""

    key: str
    buckets: int

    def bucket(self) -> Column:
        """Return an expression for each row's bucket id."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).alias("bucket")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket ids of the keys in ``rows``."""
        return sorted(
            row.bucket for row in rows.select(self.bucket()).distinct().collect()
        )

    def overwrite(self, rows: DataFrame, root: str) -> None:
        self.store_in(rows, self.path(root))

    def store_in(self, rows: DataFrame, path: str) -> None:
        """Overwrite ``path`` with ``rows``, partitioned by bucket."""
        _overwrite(rows.sparkSession, self._writer(rows), path)

    def scan(
        self, spark: SparkSession, path: str, buckets: Sequence[int] | None
    ) -> DataFrame:
        """Read ``buckets`` (all if ``None``) from ``path``, pruning other partitions."""
        rows = self._scan(spark, path)
        if buckets is not None and "bucket" in rows.columns:
            rows = rows.filter(F.col("bucket").isin(list(buckets)))
        return rows.select(*self.columns)

    def replace_buckets(
        self, rows: DataFrame, root: str, buckets: Sequence[int]
    ) -> None:
        """Overwrite ``buckets`` with ``rows``, leaving other buckets untouched."""
        names = set(map(str, buckets))
        keys = rows.select(self.bucket())
        self._replace_partitions(
            self._writer(rows), keys, root, lambda name: name in names
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Unlike a repartition, a rebalance splits buckets that contain skewed keys.
        rebalanced_df = rows.select(*self.columns, self.bucket()).hint(
            "rebalance", "bucket"
        )
        return rebalanced_df.write.partitionBy("bucket")


def _overwrite(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite all of ``path`` and write a success marker, regardless of the session config."""
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    Folder(spark, path).touch(_SUCCESS_MARKER)


def _build_clustered_writer(
    rows: DataFrame,
    partition_col: str,
    cluster_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrameWriter:
    """Build a range-partitioned writer, so key ranges of a partition's files do not overlap.

    The input partition id is the last range column, which allows a skewed key to be split. The
    task count scales with the row count, so each task sorts a similar amount at any table size.
    """
    spark = rows.sparkSession
    sort_cols = [partition_col, *cluster_by]
    num_tasks = min(_MIN_WRITE_TASKS, get_shuffle_partitions(spark))
    # Skip the count if this many tasks would be enough even at one byte per row.
    if (
        row_count is None
        and estimate_num_tasks(spark, estimated_bytes(rows)) > num_tasks
    ):
        row_count = rows.count()
    num_tasks = max(num_tasks, estimate_num_tasks(spark, row_count or 0))
    return (
        rows.withColumn("_reader", F.spark_partition_id())
        .repartitionByRange(num_tasks, *sort_cols, "_reader")
        .drop("_reader")
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy(partition_col)
    )
