"""Helpers for running NumPy code over a DataFrame's text column in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.arrays import lengths_to_offsets, mark_run_starts

# A task's intermediate arrays are tens of times larger than the text it is processing.
SLICE_BYTES = 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# A broadcast hash table with this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

TEXT_KEY = ["id", "version"]

Columns = Sequence[np.ndarray | pa.Array | list]
Key = dict[str, Column]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def prepare_text_for_arrow(df: DataFrame, column: str) -> Column:
    """Return a text column as valid UTF-8, and lower the session's Arrow batch size unless it is already set.

    Spark's default limit suits short rows. With documents, each copy of a batch would use 64 MB of off-heap memory.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return F.make_valid_utf8(text_or_empty(column))


def make_temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def select_texts_with_id(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``id`` and ``text`` for rows with a non-null id."""
    return select_keyed_texts(docs, id_key(id_column), text_column)


def id_key(id_column: str) -> Key:
    """Build a join key that identifies each document by ``id``."""
    return {"id": F.col(id_column).cast("long")}


def text_key(docs: DataFrame, id_column: str, text_column: str) -> Key:
    """Build an (``id``, ``version``) join key, so offsets from one text never apply to another with the same id.

    If any id is duplicated, the version is a hash of the text. Otherwise it is 0, which adds negligible shuffle cost.
    """
    key = id_key(id_column)
    duplicates = (
        docs.groupBy(key["id"].alias("id"))
        .count()
        .where("id IS NOT NULL AND count > 1")
    )
    return key | {
        "version": (
            F.lit(0).cast("long")
            if duplicates.isEmpty()
            else F.xxhash64(text_or_empty(text_column))
        )
    }


def select_keyed_texts(docs: DataFrame, key: Key, text_column: str) -> DataFrame:
    """Select the key columns and ``text`` for rows with a non-null id."""
    texts = docs.select(
        *(expr.alias(name) for name, expr in key.items()),
        text_or_empty(text_column).alias("text"),
    )
    return texts.where(F.col("id").isNotNull())


def join_derived_columns(
    docs: DataFrame, key: Key, results: DataFrame, derive: Callable[[Column], dict]
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from the matched row (a struct or null).

    ``results`` must have at most one row per key. It is packed into a struct to avoid name collisions with ``docs``.
    It grows with the corpus and is much larger in memory than on disk, so a sort-merge join hint prevents Spark
    from broadcasting it based on file size.
    """
    struct_col = make_temp_column_name()
    packed = results.select(F.struct("*").alias(struct_col))
    joined = docs.join(
        packed.hint("merge"),
        [expr == F.col(struct_col)[name] for name, expr in key.items()],
        "left",
    )
    return joined.withColumns(derive(F.col(struct_col))).drop(struct_col)


def filter_by_ids(
    docs: DataFrame,
    id_column: str,
    ids: DataFrame,
    how: str,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep ('semi') or drop ('anti') the documents whose id appears in a single-column DataFrame.

    Triggers a count of ``ids``. Up to ``max_broadcast`` ids are broadcast to avoid shuffling the text; above that,
    both sides are shuffled for a sort-merge join.
    """
    join_key = make_temp_column_name()
    hinted_ids = ids.toDF(join_key).hint(
        "broadcast" if ids.count() <= max_broadcast else "merge"
    )
    return docs.join(hinted_ids, F.col(id_column) == F.col(join_key), how)


def add_text_annotations(
    docs: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which maps a slice of whole texts to one value per text.

    Only the text column is sent to the Python workers. Existing columns with the same names are overwritten.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_texts(texts: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(compute(texts[span]), arrow_schema)
            for span in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_texts, spark_schema).asNondeterministic()
    struct_col = make_temp_column_name()
    annotated = docs.withColumn(
        struct_col, annotate_udf(prepare_text_for_arrow(docs, text_column))
    )
    return annotated.withColumns(
        {name: F.col(struct_col)[name] for name in spark_schema.names}
    ).drop(struct_col)


def map_text_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df``, which must have a ``text`` column, to any number of rows matching ``schema``."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_bytes(batch["text"], slice_bytes):
                yield to_record_batch(compute(batch[span]), arrow_schema)

    return df.withColumn("text", prepare_text_for_arrow(df, "text")).mapInArrow(
        map_slices, schema
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch at text boundaries. A slice may exceed ``slice_bytes`` by less than the size of its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(mark_run_starts(byte_offsets // slice_bytes)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns, casting them to the schema's types."""
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)
