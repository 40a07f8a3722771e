"""Cross-document line deduplication using only Spark built-in functions.

Line hashes are range-partitioned and sorted by document and position, so the first occurrence of each hash
precedes its duplicates. The result is a compressed keep bitmap per document; the text itself is never sorted.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.barriers import with_pushdown_barrier
from riskframe.llm.frames import (
    TEXT_KEY,
    join_derived_columns,
    select_keyed_texts,
    text_key,
    text_or_empty,
    make_temp_column_name,
)
from riskframe.llm.words import WHITE_SPACE
from riskframe.runtime import materialize, scratch_tables

MIN_KEY_LENGTH = 10
WORD_BITS = 64

# These three settings only affect partitioning, never the result. One in SKEW_SAMPLE_MODULUS lines is sampled to
# detect skewed hashes, which are split across tasks; every other hash is sorted within a single partition.
SKEW_SAMPLE_MODULUS = 32
MIN_SKEW_SAMPLE_HITS = 3
MAX_SKEWED_HASHES = 100_000

_HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame,
    min_key_length: int = MIN_KEY_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``text_key`` and ``keep_bitmap`` of each text from which ``deduplicate_lines`` would drop a line.

    Bit ``i`` of word ``w`` is set if line ``64 * w + i`` is kept. All-ones words are omitted, so the
    bitmap is a sparse, sorted list of ``(word, bits)``.
    """
    return _compute_bitmaps(
        select_keyed_texts(docs, text_key(docs, id_column, text_column), text_column),
        min_key_length,
    )


def deduplicate_lines(
    docs: DataFrame,
    min_key_length: int = MIN_KEY_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep each duplicated line only in the document with the smallest id, and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n`` and compared by a normalised key: the line with ASCII whitespace trimmed and A-Z
    lowercased. Lines with keys shorter than ``min_key_length`` are always kept, as are duplicates within the
    first document.

    All rows are returned. Null or empty text counts as one empty line and is returned as an empty string. Rows
    with a null id are excluded from deduplication and keep their lines. Rows with the same id count as one
    document, and each has only its own duplicate lines removed. Other columns are preserved unless their names
    collide with the output columns.
    """
    join_key = text_key(docs, id_column, text_column)
    lines_column = make_temp_column_name()
    bitmap_column = make_temp_column_name()
    with_bitmaps = join_derived_columns(
        docs,
        join_key,
        _compute_bitmaps(
            select_keyed_texts(docs, join_key, text_column), min_key_length
        ),
        lambda matched: {
            lines_column: F.split(text_or_empty(text_column), "\n"),
            bitmap_column: F.coalesce(matched.keep_bitmap, F.array()),
        },
    )
    output_columns = {
        text_column: with_pushdown_barrier(
            F.array_join(
                _apply_keep_bitmap(F.col(lines_column), F.col(bitmap_column)), "\n"
            )
        ),
        "n_lines": F.size(lines_column).cast("long"),
        "n_dropped": F.aggregate(
            bitmap_column,
            F.lit(0),
            lambda acc, entry: acc + WORD_BITS - F.bit_count(entry.bits),
        ).cast("long"),
    }
    return with_bitmaps.withColumns(output_columns).drop(lines_column, bitmap_column)


def _compute_bitmaps(texts: DataFrame, min_key_length: int) -> DataFrame:
    with scratch_tables():
        bitmaps = (
            _find_duplicate_lines(materialize(_hash_lines(texts, min_key_length)))
            .groupBy(*TEXT_KEY, F.expr(f"int(position div {WORD_BITS})").alias("word"))
            .agg(
                F.expr(f"~bit_or(shiftleft(1L, position % {WORD_BITS}))").alias("bits")
            )
            .groupBy(TEXT_KEY)
            .agg(
                F.sort_array(F.collect_list(F.struct("word", "bits"))).alias(
                    "keep_bitmap"
                )
            )
        )
        return materialize(bitmaps, outlive_block=True)


def _hash_lines(texts: DataFrame, min_key_length: int) -> DataFrame:
    """Return the text key, position and 128-bit hash of each normalised line that meets ``min_key_length``."""
    lines = texts.select(
        *TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    keyed_lines = lines.filter(F.length(stripped) >= min_key_length).select(
        *TEXT_KEY, "position", key.alias("key")
    )
    return keyed_lines.withColumns(
        {"high": F.xxhash64("key"), "low": F.xxhash64(F.lit(1), "key")}
    ).drop("key")


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose hash also occurs in a document with a smaller id.

    For skewed hashes, the first document id comes from a partial aggregation instead of the window. Their rows
    then need not be co-located, so range partition boundaries can fall between any two of their documents.
    """
    sample_counts = (
        lines.filter(
            F.pmod(F.xxhash64("id", "position"), F.lit(SKEW_SAMPLE_MODULUS)) == 0
        )
        .groupBy(_HASH_COLUMNS)
        .count()
    )
    min_hits = max(
        MIN_SKEW_SAMPLE_HITS, lines.count() // SKEW_SAMPLE_MODULUS // MAX_SKEWED_HASHES
    )
    skewed_hashes = (
        sample_counts.filter(F.col("count") >= min_hits)
        .orderBy(F.desc("count"), *_HASH_COLUMNS)
        .limit(MAX_SKEWED_HASHES)
    )
    first_ids = (
        lines.join(F.broadcast(skewed_hashes), _HASH_COLUMNS, "semi")
        .groupBy(_HASH_COLUMNS)
        .agg(F.min("id").alias("owner"))
    )

    partition_keys = [*_HASH_COLUMNS, "part"]
    window = (
        Window.partitionBy(partition_keys)
        .orderBy("id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.join(F.broadcast(first_ids), _HASH_COLUMNS, "left")
        .withColumn("part", F.when(F.col("owner").isNotNull(), F.col("id")))
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys, "id", "position")
        .withColumn("first_id", F.coalesce("owner", F.first("id").over(window)))
        .filter("id > first_id")
        .select(*TEXT_KEY, "position")
    )


def _apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    """Apply a sparse bitmap in one pass: filter the lines covered by its entries and copy the rest."""

    def get_end_offset(index: Column) -> Column:
        return F.coalesce((F.get(bitmap, index).word + 1) * WORD_BITS, F.lit(0))

    def filter_chunk(entry: Column, index: Column) -> Column:
        start = entry.word * WORD_BITS
        previous_end = get_end_offset(index - 1)
        filtered = F.filter(
            F.slice(lines, start + 1, WORD_BITS),
            lambda _, bit: F.getbit(entry.bits, bit) == 1,
        )
        return F.concat(
            F.slice(lines, previous_end + 1, start - previous_end), filtered
        )

    trailing_lines = F.slice(
        lines, get_end_offset(F.size(bitmap) - 1) + 1, F.size(lines)
    )
    return F.concat(F.flatten(F.transform(bitmap, filter_chunk)), trailing_lines)
