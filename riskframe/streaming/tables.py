"""Streaming sinks that maintain Parquet tables from input with unbounded duplicates and late data.

A watermark cannot guarantee deduplication of arbitrarily late rows, and ``dropDuplicates`` without one
keeps every key in executor state. These sinks deduplicate against the output table instead. The table is
partitioned by a column whose value is the same across duplicates, so each batch reads keys only from the
partitions it touches, and other partitions are neither listed nor read. Files are sorted by key, so within
those partitions Parquet skips pages outside the batch's key ranges.

Writes are idempotent: Spark can safely replay a batch after a failure at any step.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.locations import exists
from riskframe.runtime import cached, create_small_df
from riskframe.streaming.versions import VersionedTable

# A batch that touches more partitions than this reads the whole table instead of individual partition paths.
MAX_NAMED_PARTITIONS = 1_000

# Number of buckets a batch's keys are grouped into, and the maximum number of ranges in the scan filter.
KEY_CELLS = 4_096
MAX_KEY_RANGES = 64

_WHOLE_TABLE = ("",)


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the job that writes to ``output``."""
    return f"{output}/progress"


def _read_partitions(
    spark: SparkSession,
    location: str,
    schema: StructType,
    partitions: Sequence[str] = _WHOLE_TABLE,
) -> DataFrame:
    """Read the given partition directories, returning an empty DataFrame if none exist."""
    paths = [path for name in partitions if exists(spark, path := f"{location}/{name}")]
    if not paths:
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", location)
        .parquet(*paths)
        .select(*schema.names)
    )


def _build_key_range_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all keys in the batch and excludes the largest gaps between them."""
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.expr(f"{key} div {(max_key - min_key) // KEY_CELLS + 1}")
    bucket_ranges = sorted(
        row[1:]
        for row in batch_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [
        (prev_max, next_min)
        for (_, prev_max), (next_min, _) in pairwise(bucket_ranges)
        if next_min - prev_max > 1
    ]
    bounds = sorted(
        chain(
            (min_key, max_key),
            *nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]),
        )
    )
    return F.expr(
        " OR ".join(
            f"{key} >= {low} AND {key} <= {high}"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
    )


class StreamingJob(ABC):
    """Base class for jobs that stream ``rows`` to the table ``<output>/<name>`` and resume from a checkpoint."""

    def __init__(self, rows: DataFrame, output: str, name: str):
        self._rows = rows
        self._output = output
        self._location = f"{output}/{name}"

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer for the output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with a trigger interval such as '5 minutes', or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer()
            .option("checkpointLocation", get_checkpoint_path(self._output))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start().awaitTermination()
        return self.table()

    def table(self) -> DataFrame:
        """Read the job's output table."""
        return _read_partitions(
            self._rows.sparkSession, self._location, self._rows.schema
        )


class DeduplicatingSink(StreamingJob):
    """Append-only sink that deduplicates rows by key.

    Rows with the same ``key`` are duplicates and must have the same ``partition`` value; neither may be null.
    The first key column must be an integer, ideally increasing over time. ``table()`` omits the ``hidden`` columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        output: str,
        name: str,
        key: Sequence[str],
        partition: str,
        hidden: Sequence[str] = (),
    ):
        super().__init__(rows, output, name)
        self._key = list(key)
        self._partition = partition
        self._hidden = hidden

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.foreachBatch(
            lambda batch_df, _: self._add(batch_df)
        )

    def table(self) -> DataFrame:
        return super().table().drop(self._partition, *self._hidden)

    def _add(self, batch_df: DataFrame) -> None:
        # Deduplicate before joining so that a heavily duplicated key does not cause skew.
        with cached(batch_df.dropDuplicates(self._key)) as deduped_df:
            partitions = self._partitions_of(deduped_df)
            existing_df = _read_partitions(
                batch_df.sparkSession, self._location, batch_df.schema, partitions
            )
            self._accept(self._unseen(deduped_df, existing_df), existing_df, partitions)

    def _unseen(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        if not exists(df.sparkSession, self._location):
            return df
        # Semi-join the existing keys against the batch first, so Spark can broadcast a batch that
        # turns out to be small and avoid shuffling the existing keys.
        duplicates_df = existing_df.filter(
            _build_key_range_filter(df, self._key[0])
        ).join(df, self._key, "left_semi")
        return df.join(duplicates_df, self._key, "left_anti")

    def _partitions_of(self, batch_df: DataFrame) -> Sequence[str]:
        values = (
            batch_df.select(F.col(self._partition).cast("string"))
            .distinct()
            .take(MAX_NAMED_PARTITIONS + 1)
        )
        if len(values) > MAX_NAMED_PARTITIONS:
            return _WHOLE_TABLE
        return [f"{self._partition}={value}" for (value,) in values]

    def _accept(
        self, new_df: DataFrame, existing_df: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Append ``new_df``. ``existing_df`` holds the rows already in the affected ``partitions``."""
        # Rebalancing splits large partitions across tasks and avoids writing many tiny files to small ones.
        rebalanced_df = new_df.hint("rebalance", self._partition).sortWithinPartitions(
            self._partition, *self._key
        )
        rebalanced_df.write.mode("append").partitionBy(self._partition).parquet(
            self._location
        )


@dataclass(frozen=True)
class AggregationSpec:
    """The event columns that a monitor groups by, sums, and takes the maximum of."""

    groups: Sequence[str]
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()

    def of(self, rows: DataFrame, *also_by: str) -> DataFrame:
        """Aggregate raw events, previous aggregates, or a union of both."""
        return rows.groupBy(*self.groups, *also_by).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        )


class Monitor(DeduplicatingSink):
    """Maintains aggregates of deduplicated events in ``<output>/monitor``, a ``VersionedTable``.

    Each batch's new events are appended to an events table and merged into the per-partition ``totals``.
    ``present`` then builds the monitoring table from the totals of all partitions, which are a small dataset.

    Only the first batch after a start can be a replay of an interrupted batch. That batch therefore ignores
    the stored totals of its partitions and recomputes them from the events table.
    """

    def __init__(
        self,
        events: DataFrame,
        output: str,
        key: Sequence[str],
        partition: str,
        totals: AggregationSpec,
        present: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(events, output, "events", key, partition)
        self._totals = totals
        self._present = present
        self._dashboard = VersionedTable(f"{output}/monitor")
        self._totals_are_current = False

    def table(self) -> DataFrame:
        spark = self._rows.sparkSession
        empty_totals_df = self._totals.of(
            create_small_df(spark, [], self._rows.schema), self._partition
        )
        schema = self._present(empty_totals_df).schema
        current_path = self._dashboard.current(spark)
        return (
            _read_partitions(spark, current_path, schema)
            if current_path
            else create_small_df(spark, [], schema)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        self._totals_are_current = False
        return super().start(every)

    def _accept(
        self, new_df: DataFrame, existing_df: DataFrame, partitions: Sequence[str]
    ) -> None:
        spark = new_df.sparkSession
        location = f"{self._output}/totals"
        schema = self._totals.of(new_df, self._partition).schema
        previous_df = (
            _read_partitions(spark, location, schema, partitions)
            if self._totals_are_current
            else existing_df
        )
        with cached(new_df):
            totals_df = self._totals.of(
                previous_df.unionByName(new_df, allowMissingColumns=True),
                self._partition,
            )
            writer = totals_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(self._partition).parquet(location)
            super()._accept(new_df, existing_df, partitions)
        self._dashboard.publish(
            self._present(_read_partitions(spark, location, schema))
        )
        self._totals_are_current = True
