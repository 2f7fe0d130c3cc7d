"""SparkSession setup, shared scratch storage, caching, checkpointing and task sizing."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadtrail.sources.files import TempFolder, child

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Target number of rows per task for large sorts and window operations.
ROWS_PER_TASK_SETTING = "spark.leadtrail.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
# Spark sizes tasks by compressed bytes. These factors convert the row target into byte limits.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 2,
    "spark.sql.autoBroadcastJoinThreshold": 4,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

_sizing_lock = threading.Lock()
# Per session: the count of active small_tasks contexts, and the ExitStack that restores its
# settings when the last one exits.
_sized_sessions: dict[SparkSession, tuple[int, ExitStack]] = {}

# These settings only affect performance and cleanup. Results do not depend on them.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default 100-entry codegen cache, so the next would get no cache hits.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# The default INT96 timestamps have no statistics, so time filters and null checks cannot skip data.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    **_PARQUET_TIMESTAMP_SETTINGS,
    # Prefer a shuffled hash join to sort-merge when runtime statistics show that one side's
    # partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce small cached results, so they are stored and written in few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Without this, unused shuffle files fill executor disks until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a tuned session. ``settings`` and the cluster's own SQL settings take precedence."""
    builder = SparkSession.builder.appName("leadtrail")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with extra ``settings`` that are isolated from other threads' jobs."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


@contextmanager
def time_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet timestamps with statistics, unless their type is already set."""
    with with_settings(spark, get_unset_defaults(spark, _PARQUET_TIMESTAMP_SETTINGS)):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without the setting it lies in the session's warehouse, unless that is a local folder and the
    session runs on a cluster.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = child(spark.conf.get("spark.sql.warehouse.dir"), "leadtrail-work")
        if shared_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory."""
    return _new_temp_folder(spark).location


def _new_temp_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(spark, get_shared_folder(spark), "leadtrail")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but use Parquet for size statistics and pruning."""
    return _store(rows, new_temp_path(rows.sparkSession))


def _store(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with with_settings(spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize_to_parquet`, but the result is only valid within the context."""
        temp_dir = _new_temp_folder(rows.sparkSession)
        materialized_df = _store(rows, temp_dir.location)
        self._folders[materialized_df] = temp_dir
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store` without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but materialize eagerly to give the planner accurate size statistics.

    A small result can then be broadcast, which avoids shuffling the large side of a join.
    """
    with cached(rows):
        rows.count()
        yield rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks needed to sort this many ``rows`` with low memory per task.

    File and shuffle sizes are poor predictors, because rows are many times larger in memory.
    """
    return -(-rows // _get_rows_per_task(spark))


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily limit task size for scans, joins and aggregations of up to ``rows`` rows.

    By default, Spark creates one task per core until each holds millions of rows, and never more
    than the session's shuffle partitions. Unlike a repartition, this still allows map-side
    aggregation of a hot key. Shuffle sizing requires adaptive query execution.

    Stricter session settings are preserved. Contexts may nest and overlap across threads; the
    settings are restored when the last one exits.
    """
    with _sizing_lock:
        ref_count, exit_stack = _sized_sessions.get(spark, (0, ExitStack()))
        exit_stack.enter_context(with_settings(spark, _task_size_settings(spark, rows)))
        _sized_sessions[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _sizing_lock:
            ref_count, exit_stack = _sized_sessions.pop(spark)
            if ref_count > 1:
                _sized_sessions[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


@contextmanager
def sized_for(
    spark: SparkSession, *tables: DataFrame, row_count: int | None = None
) -> Iterator[None]:
    """Apply :func:`small_tasks` to ``tables``, counting rows only if their size estimate is large.

    Pass ``row_count``, either exact or an upper bound, to skip the count.
    """
    with small_tasks(spark):
        is_large = estimate_num_tasks(
            spark, sum(map(estimated_bytes, tables))
        ) > _get_initial_partitions(spark)
        if is_large and row_count is None:
            row_count = sum(table.count() for table in tables)
        with small_tasks(spark, row_count or 0):
            yield


def _task_size_settings(spark: SparkSession, rows: int) -> dict[str, str]:
    byte_limits = {
        key: size * _get_rows_per_task(spark) for key, size in _BYTES_PER_ROW.items()
    }
    overrides = {
        key: limit
        for key, limit in byte_limits.items()
        if limit < _get_configured_bytes(spark, key)
    }
    if (num_tasks := estimate_num_tasks(spark, rows)) > _get_initial_partitions(spark):
        overrides[_INITIAL_PARTITIONS_SETTING] = num_tasks
    return {key: str(value) for key, value in overrides.items()}


def _get_configured_bytes(spark: SparkSession, key: str) -> float:
    """Parse a size setting such as ``8m`` into bytes. Return infinity if it is unset."""
    if size_match := re.match(
        r"\s*(-?\d+)([kmgtp]?)", (spark.conf.get(key, None) or "").lower()
    ):
        return int(size_match[1]) * 1024 ** "bkmgtp".index(size_match[2])
    return float("inf")


def _get_initial_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or get_shuffle_partitions(spark)
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
