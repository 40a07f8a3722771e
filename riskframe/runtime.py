"""Spark session setup and utilities for materialization, caching and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from statistics import median_low
from threading import Condition
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import TooManyValuesError
from riskframe.locations import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets a task write to both a table and its quarantine without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.ui.enabled": "false",
}

# On-disk input expands about 4x in a shuffle, so this gives partitions of roughly 250 MB in memory.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_CONCURRENT_JOBS = 8

# The remaining executor storage memory is left for sorts and shuffles, which share the same pool.
CACHE_FRACTION = 0.8

Key = TypeVar("Key")
Result = TypeVar("Result")

# The tables created by ``materialize`` for each active ``scratch_tables`` scope, outermost first.
_active_scopes: ContextVar[tuple[list, ...]] = ContextVar("open_blocks", default=())


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with settings tuned for the library. Any other session also works."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**SESSION_SETTINGS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size and default parallelism, unless already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output location."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, outlive_block: bool = False) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read it back.

    The table survives executor loss and, unlike a checkpoint, supports column pruning. It is deleted when the
    innermost ``scratch_tables`` scope exits, or its parent scope if ``outlive_block`` is set. If there is no such
    scope, it is deleted when the application exits.
    """
    spark = rows.sparkSession
    table_path = f"{get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(table_path)
    file_system, path = resolve_path(spark, table_path)
    scopes = _active_scopes.get()[: -1 if outlive_block else None]
    if scopes:
        scopes[-1].append((file_system, path))
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete the tables that ``materialize`` creates in this scope on exit. Also usable as a decorator."""
    temp_tables = []
    token = _active_scopes.set((*_active_scopes.get(), temp_tables))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for file_system, path in temp_tables:
            file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Prefer this to ``materialize`` for small results or to preserve partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


class CacheBudget:
    """A memory budget that keeps concurrent actions from evicting each other's cached data to disk."""

    def __init__(self, size: int):
        self._size = self._free = size
        self._released = Condition()

    @classmethod
    def of(cls, spark: SparkSession) -> "CacheBudget":
        """Create a budget based on the storage memory of the current executors."""
        executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
        storage_sizes = [
            executor.totalOnHeapStorageMemory() for executor in executors
        ] or [0]
        # Executors are identically sized. The list includes the driver, which caches data only if it is the sole entry.
        return cls(
            int(
                CACHE_FRACTION
                * median_low(storage_sizes)
                * max(1, len(storage_sizes) - 1)
            )
        )

    @contextmanager
    def reserve(self, size: int) -> Iterator[None]:
        """Block until ``size`` bytes are free and reserve them until exit. Oversized requests take the whole budget."""
        size = min(size, self._size)
        with self._released:
            self._released.wait_for(lambda: size <= self._free)
            self._free -= size
        try:
            yield
        finally:
            with self._released:
                self._free += size
                self._released.notify_all()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``TooManyValuesError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyValuesError(f"Found more than {limit:,} {description}.")
    return collected


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Key, Result]:
    """Run independent Spark actions in a thread pool to reduce idle time, and return their results by key."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
