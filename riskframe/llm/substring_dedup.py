"""Substring deduplication: remove every long word sequence that occurs more than once in a corpus.

A difference cover modulo a period is a set of residues whose pairwise differences include every residue. For any
two copies of a window, some shift smaller than the period therefore aligns both with cover positions. It is enough
to hash short anchors at those positions, about a quarter of the total. Only duplicate anchors are extended to the
full windows around them. These are also compared by hash, so duplicate pairs are never enumerated.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.llm.arrays import (
    merge_spans,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from riskframe.llm.frames import (
    TEXT_KEY,
    Columns,
    join_derived_columns,
    select_keyed_texts,
    map_text_batches,
    text_key,
    text_or_empty,
    make_temp_column_name,
)
from riskframe.llm.phases import in_phases
from riskframe.llm.words import hash_sequences, split_words
from riskframe.runtime import materialize

WINDOW_WORDS = 35

# Periods of the form q * q + q + 1, whose covers have only q + 1 residues.
PERIODS = (1, 3, 7, 13, 21, 31)
# Shorter anchors would often match by chance, wasting work on extending false positives.
MIN_ANCHOR_WORDS = 8

_SLICE_BYTES = 4 * 2**20
_OCCURRENCES_SCHEMA = (
    "high long, low int, id long, version long, start int, repeated_words int"
)


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Find a smallest set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``text_key`` and ``spans`` of each text containing a word window that occurs more than once.

    ``spans`` lists the sorted, zero-based ``(start, stop)`` word ranges covered by duplicate windows.
    Windows are considered equal if their 96-bit hashes match.
    """
    return _compute_spans(
        select_keyed_texts(docs, text_key(docs, id_column, text_column), text_column),
        window,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all occurrences of every duplicate window, including the first, and add ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalisation. The text is replaced by the remaining
    words, joined with single spaces. Duplicates within a document also count, even if they overlap.

    All rows are preserved. Null or empty text has no words and is returned as an empty string. Rows with a null id
    are excluded from matching and keep their words. Rows that share an id are each evaluated on their own text, so
    every window in a duplicate row is a duplicate. Existing columns with the same names as the outputs are
    overwritten; other columns pass through.
    """
    join_key = text_key(docs, id_column, text_column)
    words_col = make_temp_column_name()
    spans_col = make_temp_column_name()
    all_words = F.regexp_extract_all(
        text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )
    joined_df = join_derived_columns(
        docs,
        join_key,
        _compute_spans(select_keyed_texts(docs, join_key, text_column), window),
        lambda derived: {
            words_col: all_words,
            spans_col: F.coalesce(derived.spans, F.array()),
        },
    )
    retained_col = make_temp_column_name()
    output_columns = {
        text_column: F.array_join(retained_col, " "),
        "n_words": F.size(words_col).cast("long"),
        "n_removed": (F.size(words_col) - F.size(retained_col)).cast("long"),
    }
    return (
        joined_df.withColumn(
            retained_col, _words_outside_spans(F.col(words_col), F.col(spans_col))
        )
        .withColumns(output_columns)
        .drop(words_col, spans_col, retained_col)
    )


def _compute_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise InputError("A window must have at least one word.")
    period = max(
        period
        for period in PERIODS
        if period == 1 or window - period + 1 >= MIN_ANCHOR_WORDS
    )
    anchor_size = window - period + 1

    with in_phases(texts.sparkSession):
        hash_anchors = partial(
            _hash_anchors,
            size=anchor_size,
            window=window,
            period=period,
            cover=find_difference_cover(period),
        )
        anchor_spans = materialize(
            _merge_repeated_spans(
                map_text_batches(
                    texts, hash_anchors, _OCCURRENCES_SCHEMA, _SLICE_BYTES
                ),
                anchor_size,
                ["high"],
            )
        )
        hash_windows = partial(_hash_extended_windows, window=window, reach=period - 1)
        windows = map_text_batches(
            texts.join(anchor_spans.hint("merge"), TEXT_KEY),
            hash_windows,
            _OCCURRENCES_SCHEMA,
            _SLICE_BYTES,
        )
        return materialize(
            _merge_repeated_spans(windows, window, ["high", "low"]), outlive_block=True
        )


def _hash_anchors(
    rows: pa.RecordBatch, size: int, window: int, period: int, cover: tuple[int, ...]
) -> Columns:
    """Hash ``size`` words at each cover position, skipping texts shorter than one window."""
    words = split_words(rows["text"])
    offsets = lengths_to_offsets(words.counts)
    position_counts = np.where(words.counts >= window, words.counts - size + 1, 0)
    on_cover = np.isin(np.arange(period), cover)[
        concat_ranges(0, position_counts) % period
    ]
    starts = concat_ranges(offsets[:-1], position_counts)[on_cover]
    hashes = hash_sequences(words.hashes(), starts, size)
    return _preaggregate_occurrences(
        rows, offsets, starts, size, hashes, np.zeros_like(hashes)
    )


def _hash_extended_windows(rows: pa.RecordBatch, window: int, reach: int) -> Columns:
    """Extend duplicate anchor spans by ``reach`` words on each side and hash every window within them."""
    words = split_words(rows["text"])
    offsets = lengths_to_offsets(words.counts)
    spans = rows["spans"].flatten()
    text_indices = get_parent_indices(rows["spans"].value_lengths().to_numpy())
    first_starts = np.maximum(spans.field("start").to_numpy() - reach, 0)
    last_starts = (
        np.minimum(spans.field("stop").to_numpy() + reach, words.counts[text_indices])
        - window
    )
    is_start = np.zeros(offsets[-1], bool)
    is_start[
        concat_ranges(
            offsets[text_indices] + first_starts,
            np.maximum(last_starts - first_starts + 1, 0),
        )
    ] = True
    starts = np.flatnonzero(is_start)
    high, low = (hash_sequences(words.hashes(seed), starts, window) for seed in (0, 1))
    return _preaggregate_occurrences(rows, offsets, starts, window, high, low)


def _preaggregate_occurrences(
    rows: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    size: int,
    high: np.ndarray,
    low: np.ndarray,
) -> Columns:
    """Pre-aggregate hashes so that each is emitted only once per batch, regardless of its frequency.

    Duplicates within the batch are resolved locally and emitted as merged spans. These rows have
    ``repeated_words > 0`` and are keyed by a hash of their location instead of their content.
    """
    order = np.argsort(high)
    is_first = mark_run_starts(high[order], low[order])
    distinct_indices = np.sort(order[is_first])
    duplicate_starts = starts[np.sort(order[~(is_first & np.roll(is_first, -1))])]
    span_starts, span_stops = merge_spans(duplicate_starts, duplicate_starts + size)

    batch_positions = np.concatenate([starts[distinct_indices], span_starts])
    text_indices = get_parent_indices(np.diff(offsets))[batch_positions]
    positions = batch_positions - offsets[text_indices]
    ids, versions = (rows[name].to_numpy()[text_indices] for name in TEXT_KEY)
    span_rows = slice(len(distinct_indices), None)
    location_hashes = mix64(
        mix64(ids[span_rows] ^ versions[span_rows])
        + positions[span_rows].astype(np.uint64)
    )
    high, low = (
        np.concatenate([hashes[distinct_indices], location_hashes])
        for hashes in (high, low)
    )
    repeated_words = np.concatenate(
        [np.zeros_like(distinct_indices), span_stops - span_starts]
    )
    return (
        high.view(np.int64),
        low.astype(np.int32),
        ids,
        versions,
        positions,
        repeated_words,
    )


def _merge_repeated_spans(
    occurrences: DataFrame, size: int, hash_columns: list[str]
) -> DataFrame:
    """Filter to duplicate occurrences and merge their word ranges into ``spans`` per document."""
    counts_df = occurrences.withColumn(
        "copies", F.count("*").over(Window.partitionBy(hash_columns))
    )
    duplicates_df = counts_df.filter("copies > 1 OR repeated_words > 0").select(
        *TEXT_KEY,
        "start",
        (F.col("start") + F.greatest("repeated_words", F.lit(size))).alias("stop")
    )
    window_spec = Window.partitionBy(TEXT_KEY).orderBy("start", "stop")
    after_gap = F.col("start") > F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates_df.withColumn("after_gap", after_gap)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy(*TEXT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _words_outside_spans(words: Column, spans: Column) -> Column:
    """Return the words that are not covered by any span."""

    def get_span_stop(index: Column) -> Column:
        return F.coalesce(F.get(spans, index).stop, F.lit(0))

    def build_mask_segment(span: Column, index: Column) -> Column:
        gap_mask = F.array_repeat(F.lit(True), span.start - get_span_stop(index - 1))
        return F.concat(gap_mask, F.array_repeat(F.lit(False), span.stop - span.start))

    keep_mask = F.flatten(F.transform(spans, build_mask_segment))
    masked_words = F.zip_with(
        words, keep_mask, lambda word, keep: F.when(F.coalesce(keep, F.lit(True)), word)
    )
    return F.when(F.size(spans) == 0, words).otherwise(F.array_compact(masked_words))
