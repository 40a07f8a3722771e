"""Indexing and one-hot encoding of payment types. Types are matched exactly, without normalization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.lookup import lookup_join
from riskframe.runtime import materialize, create_small_df
from riskframe.schema import TYPE, quoted_column_names

TYPE_INDEX = "type_index"

# Up to this many types are looked up in an array literal. Larger sets are indexed on the cluster and joined.
MAX_LISTED_TYPES = 100

POSITION = "_position"


def count_by_type(rows: DataFrame) -> DataFrame:
    """Count the rows of each non-null type."""
    return rows.filter(F.col(TYPE).isNotNull()).groupBy(TYPE).count()


def _frequency_order() -> list[Column]:
    return [F.desc("count"), F.col(TYPE)]


def most_frequent_type(rows: DataFrame) -> str | None:
    """Return the most frequent non-null type, breaking ties in code point order. Works at any cardinality."""
    top_row = count_by_type(rows).orderBy(*_frequency_order()).first()
    return top_row[TYPE] if top_row else None


def category_index(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or null if it is not found."""
    position = F.array_position(F.lit(list(categories)).cast("array<string>"), value)
    return F.nullif(position, F.lit(0)).cast("int") - 1


def indicators(position: Column, size: int) -> Column:
    """Return a one-hot array of length ``size``, or all zeros if ``position`` is null or past the end."""
    zeros = F.array_repeat(F.lit(0.0), size)
    if not size:
        return zeros
    one_hot = F.array_insert(
        F.array_repeat(F.lit(0.0), size - 1), position.cast("int") + 1, F.lit(1.0)
    )
    return F.when(position < size, one_hot).otherwise(zeros)


@dataclass(frozen=True)
class Numbering:
    """An ordered index of ``size`` distinct types, stored as a list when small and as a lookup table otherwise."""

    size: int = 0
    types: Sequence[str] | DataFrame = ()

    @classmethod
    def by_frequency(
        cls, counts: DataFrame, max_listed: int = MAX_LISTED_TYPES
    ) -> "Numbering":
        """Index the types from ``count_by_type`` by descending frequency, breaking ties in code point order."""
        return cls._in_order(counts, _frequency_order(), max_listed)

    @classmethod
    def by_name(
        cls, counts: DataFrame, max_listed: int = MAX_LISTED_TYPES
    ) -> "Numbering":
        """Index the types from ``count_by_type`` in code point order."""
        return cls._in_order(counts, [F.col(TYPE)], max_listed)

    @classmethod
    def _in_order(
        cls, counts: DataFrame, sort_cols: Sequence[Column], max_listed: int
    ) -> "Numbering":
        top_types = [
            row[TYPE] for row in counts.orderBy(*sort_cols).take(max_listed + 1)
        ]
        if len(top_types) <= max_listed:
            return cls(len(top_types), top_types)
        lookup_df = _index_by_range_partition(counts, sort_cols)
        return cls(lookup_df.count(), lookup_df)

    @property
    def is_table(self) -> bool:
        return isinstance(self.types, DataFrame)

    def locate(self, rows: DataFrame, column: str = TYPE) -> DataFrame:
        """Add ``POSITION``, the index of the value in ``column``, which is null for unknown types."""
        if not self.is_table:
            return rows.withColumn(POSITION, category_index(F.col(column), self.types))
        lookup_df = self.types.withColumnRenamed(TYPE, column)
        return lookup_join(rows, lookup_df, column, "left").select(
            *quoted_column_names(rows), POSITION
        )

    def index(self, rows: DataFrame) -> DataFrame:
        """Add the index of each row's type as ``type_index``."""
        return (
            self.locate(rows)
            .withColumn(TYPE_INDEX, F.col(POSITION).cast("double"))
            .drop(POSITION)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each type and its ``POSITION``."""
        if self.is_table:
            return self.types
        return create_small_df(
            spark,
            [(name, i) for i, name in enumerate(self.types)],
            f"{TYPE} string, {POSITION} int",
        )

    def names(self) -> list[str]:
        """Collect all types to the driver in index order. Only needed when exporting to MLlib format."""
        return (
            [row[TYPE] for row in self.types.orderBy(POSITION).collect()]
            if self.is_table
            else list(self.types)
        )


def _index_by_range_partition(
    counts: DataFrame, sort_cols: Sequence[Column]
) -> DataFrame:
    """Index the types by row number within each range partition, offset by the sizes of preceding partitions."""
    partitioned = materialize(
        counts.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    size = F.col("count")
    partition_sizes = partitioned.groupBy("range").count()
    offsets = partition_sizes.select(
        "range", (F.sum(size).over(Window.orderBy("range")) - size).alias("offset")
    )
    position = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(*sort_cols))
        - 1
    )
    return materialize(
        partitioned.join(offsets, "range").select(
            TYPE, position.cast("int").alias(POSITION)
        )
    )


def index_types(rows: DataFrame, max_listed: int = MAX_LISTED_TYPES) -> DataFrame:
    """Add a zero-based ``type_index`` ordered by descending frequency, breaking ties in code point order."""
    return Numbering.by_frequency(count_by_type(rows), max_listed).index(rows)


def encode_types(rows: DataFrame, max_listed: int = MAX_LISTED_TYPES) -> DataFrame:
    """Add ``type_index`` and its one-hot encoding ``type_encoded``. The least frequent type is all zeros."""
    numbering = Numbering.by_frequency(count_by_type(rows), max_listed)
    position = F.col(POSITION)
    encodings = {
        TYPE_INDEX: position.cast("double"),
        "type_encoded": indicators(position, max(numbering.size - 1, 0)),
    }
    return numbering.locate(rows, TYPE).withColumns(encodings).drop(POSITION)


def one_hot_encode_types(
    rows: DataFrame, train_df: DataFrame, max_listed: int = MAX_LISTED_TYPES
) -> DataFrame:
    """Add ``type_used``, its one-hot ``indicators`` over the training types in code point order, and ``unseen``.

    Null types are imputed with the most frequent training type. Types unseen in training are encoded as all zeros.
    """
    numbering = Numbering.by_name(count_by_type(train_df), max_listed)
    imputed = rows.withColumn(
        "type_used", F.coalesce(TYPE, F.lit(most_frequent_type(train_df)))
    )
    position = F.col(POSITION)
    encodings = {
        "indicators": indicators(position, numbering.size),
        "unseen": position.isNull(),
    }
    return numbering.locate(imputed, "type_used").withColumns(encodings).drop(POSITION)
