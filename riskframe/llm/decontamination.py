"""Detect training documents that leak benchmark items.

Items are indexed with BM25, using short word n-grams as terms. Each document passage is a query, and block-max WAND
retrieves all items that score above a threshold. Each candidate is then verified by the overlap of its question and
answer with the passages that retrieved it. The index is shipped to the executors, so documents are not shuffled.

A verbatim excerpt can score below any threshold if its terms are common or spread across chunks and passages. Long
n-grams are therefore also matched exactly, and an excerpted item is retrieved regardless of its score.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    cut,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    sums,
    to_list_array,
)
from riskframe.llm.frames import (
    Columns,
    filter_by_ids,
    select_texts_with_id,
    map_text_batches,
    text_or_empty,
)
from riskframe.llm.wand import InvertedIndex
from riskframe.llm.words import hash_ngrams, is_letter_or_digit, lower_case, split_words
from riskframe.runtime import materialize, scratch_tables

# Standard BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

# Long items are indexed in chunks. Passages are twice as long and overlap by half, so a copied chunk fits within one.
TERMS_PER_CHUNK = 64
# Words per index shard, at roughly 150 bytes each. Each additional shard needs another pass over the documents.
MAX_INDEX_WORDS = 1_000_000

_LEAKS_SCHEMA = (
    "id long, item_id long, bm25 double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is retrieved if a passage reaches ``min_bm25`` times the self-score of the item or one of its chunks.
    A word is matched if it lies in a shared n-gram of ``term_words`` words. The item has leaked if both its question
    and its answer reach ``min_overlap``, or if either does and at least ``min_words`` words match in total.

    Regardless of score and overlap, an item has also leaked if it shares ``min_words`` words with the document in
    n-grams of at least ``max(run_words, term_words)`` words. These n-grams may occur anywhere in either text.
    """

    term_words: int = 3
    min_bm25: float = 0.2
    min_overlap: float = 0.7
    min_words: int = 13
    run_words: int = 7


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakCriteria = LeakCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item: both ids, ``bm25``, ``question_overlap`` and ``answer_overlap``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Text is tokenised into lowercase alphanumeric words,
    ignoring punctuation and layout. A null or empty question or answer has a null overlap and need not match.
    Items shorter than one term, documents without words and rows with a null id are skipped. Rows with duplicate
    ids are aggregated into one row with the maximum of each metric. Other columns are ignored.
    """
    texts = select_texts_with_id(docs, id_column, text_column)
    with scratch_tables():
        parsed = materialize(_parse_items(items, rule))
        n_words, n_chunks, n_terms = (
            total or 0
            for total in parsed.groupBy().sum("n_words", "n_parts", "n_terms").first()
        )
        postings = materialize(
            _build_postings(parsed, n_chunks, n_terms / max(n_chunks, 1))
        )

        n_shards = max(1, -(-n_words // index_words))
        shard_leaks = []
        for shard in range(n_shards):
            in_shard = F.pmod("item", F.lit(n_shards)) == shard
            tables = parsed.where(in_shard).drop("parts"), postings.where(in_shard)
            benchmark = _BenchmarkIndex(*(table.toArrow() for table in tables), rule)
            shard_leaks.append(
                materialize(
                    map_text_batches(
                        texts,
                        partial(_detect_batch_leaks, benchmark=benchmark, rule=rule),
                        _LEAKS_SCHEMA,
                    )
                )
            )

        max_metrics = [
            F.max(name).alias(name)
            for name in ("bm25", "question_overlap", "answer_overlap")
        ]
        leaks = (
            reduce(DataFrame.union, shard_leaks)
            .groupBy(F.col("id").alias(id_column), "item_id")
            .agg(*max_metrics)
        )
        return materialize(leaks, outlive_block=True)


def drop_leaking_documents(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakCriteria = LeakCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns.

    Rows sharing an id are kept or dropped together as one document. Rows with a null id or no words are kept.
    """
    leaks = find_leaks(docs, items, rule, id_column, text_column)
    return filter_by_ids(docs, id_column, leaks.select(id_column), "anti")


def to_continuation_items(passages: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text``, splitting the words at the midpoint into question and answer."""
    words = F.regexp_extract_all(text_or_empty("text"), F.lit(r"\S+"), 0)
    midpoint = F.ceil(F.size("words") / 2).cast("int")
    return passages.select("item_id", words.alias("words")).select(
        "item_id",
        F.array_join(F.slice("words", 1, midpoint), " ").alias("question"),
        F.array_join(F.slice("words", midpoint + 1, midpoint), " ").alias("answer"),
    )


def _parse_items(items: DataFrame, rule: LeakCriteria) -> DataFrame:
    """Deduplicate and tokenise items, returning each item's key, word hashes, question length and terms per chunk."""
    distinct_items = items.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty("question")).alias("question"),
        F.concat_ws(" ", "question", "answer").alias("text"),
    ).distinct()

    def parse_batch(rows: pa.RecordBatch) -> Columns:
        hashes, word_counts = _hash_words(rows["text"])
        terms, term_counts = hash_ngrams(hashes, word_counts, rule.term_words)
        item_indices, _, lengths = cut(term_counts, TERMS_PER_CHUNK)
        chunk_counts = np.bincount(item_indices, minlength=len(rows))
        list_columns = to_list_array(hashes.view(np.int64), word_counts), to_list_array(
            to_list_array(terms.view(np.int64), lengths), chunk_counts
        )
        return (
            rows["item"],
            rows["item_id"],
            _hash_words(rows["question"])[1],
            word_counts,
            term_counts,
            chunk_counts,
            *list_columns,
        )

    return map_text_batches(
        distinct_items.where(F.col("item_id").isNotNull()).withColumn(
            "item", F.xxhash64("*")
        ),
        parse_batch,
        """item long, item_id long, n_asking long, n_words long, n_terms long, n_parts long,
        words array<long>, parts array<array<long>>""",
    ).where("n_terms > 0")


def _build_postings(
    items: DataFrame, n_chunks: int, mean_chunk_length: float
) -> DataFrame:
    """Compute BM25 term weights, normalised to sum to 1 per chunk so that one threshold applies to all chunks."""
    occurrences = items.select(
        "item", F.posexplode("parts").alias("part", "terms")
    ).select(
        "item",
        "part",
        F.size("terms").alias("length"),
        F.explode("terms").alias("term"),
    )
    term_freqs = occurrences.groupBy("item", "part", "length", "term").count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))

    idf = F.log1p((n_chunks - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_chunk_length)
    weight = idf * F.col("count") * (BM25_K1 + 1) / (F.col("count") + saturation)
    # Sum in a fixed order to keep floating-point results deterministic across runs.
    chunk_window = Window.partitionBy("item", "part").orderBy("term")
    impact = weight / F.sum(weight).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return term_freqs.join(doc_freqs, "term").select(
        "item", "part", "term", impact.alias("impact")
    )


class _BenchmarkIndex:
    """A shard of benchmark items, with an inverted index of their chunks and an exact index of their long n-grams."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakCriteria):
        self.items = items.sort_by("item").select(
            ["item", "item_id", "n_asking", "words"]
        )
        item_keys, chunk_indices, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        rows = np.searchsorted(self.items["item"].to_numpy(), item_keys)
        chunk_keys, entries = np.unique(rows << 32 | chunk_indices, return_inverse=True)
        self.item_of_entry = chunk_keys >> 32
        self.index = InvertedIndex(terms, entries, impacts)
        self.runs = _NgramIndex(
            *from_list_array(self.items["words"].combine_chunks()), rule
        )

    def item(self, row: int) -> tuple[int, list[int], list[int]]:
        """Return an item's id and the word hashes of its question and answer."""
        item_id, question_length, words = (
            self.items[name][row].as_py() for name in ("item_id", "n_asking", "words")
        )
        return item_id, words[:question_length], words[question_length:]


class _NgramIndex:
    """Exact-match index from the hash of each long word n-gram to its start positions in the items."""

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, rule: LeakCriteria):
        self.run_words = max(rule.run_words, rule.term_words)
        self.min_words = rule.min_words
        hashes, starts = self._runs(words, word_counts)
        unique_hashes, lengths = np.unique(hashes, return_counts=True)
        self.hashes = pd.Index(unique_hashes)
        self.offsets = lengths_to_offsets(lengths)
        self.starts = starts[np.argsort(hashes)]
        self.item_offsets = lengths_to_offsets(word_counts)

    def excerpts(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int], np.ndarray]:
        """Map each (document, item) pair whose shared n-grams cover ``min_words`` to their offsets in ``words``."""
        hashes, starts = self._runs(words, word_counts)
        ngram_ids = self.hashes.get_indexer(hashes)
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]

        excerpts = {}
        for doc, doc_slice in self._well_covered(
            starts, lengths_to_offsets(word_counts)
        ):
            unique_ids = np.unique(ngram_ids[doc_slice])
            lengths = self.offsets[unique_ids + 1] - self.offsets[unique_ids]
            item_starts = self.starts[concat_ranges(self.offsets[unique_ids], lengths)]
            order = np.argsort(item_starts)
            item_ngram_ids = unique_ids.repeat(lengths)[order]
            for item, item_slice in self._well_covered(
                item_starts[order], self.item_offsets
            ):
                shared_starts = starts[doc_slice][
                    np.isin(ngram_ids[doc_slice], item_ngram_ids[item_slice])
                ]
                # Check document coverage too, or a short phrase would count once per repetition in the item.
                if self._new_words(shared_starts).sum() >= self.min_words:
                    excerpts[doc, item] = shared_starts
        return excerpts

    def _runs(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, ngram_counts = hash_ngrams(
            words.view(np.uint64), word_counts, self.run_words
        )
        return hashes, concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)

    def _new_words(self, starts: np.ndarray) -> np.ndarray:
        """Count the words in each n-gram not covered by earlier ones. ``starts`` must be sorted in ascending order."""
        return np.minimum(np.diff(starts, prepend=-self.run_words), self.run_words)

    def _well_covered(
        self, starts: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, slice]]:
        """Return the index and ``starts`` slice of each text in which the n-grams cover at least ``min_words``."""
        bounds = np.searchsorted(starts, offsets)
        coverage = sums(self._new_words(starts), np.diff(bounds))
        return [
            (text_index, slice(*bounds[text_index : text_index + 2]))
            for text_index in np.flatnonzero(coverage >= self.min_words)
        ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(lower_case(texts), is_letter_or_digit)
    return words.hashes(), words.counts


def _detect_batch_leaks(
    rows: pa.RecordBatch, benchmark: _BenchmarkIndex, rule: LeakCriteria
) -> Columns:
    words, word_counts = _hash_words(rows["text"])
    excerpts = benchmark.runs.excerpts(words, word_counts)
    leaks = []
    for (doc, item), hits in _retrieve_candidates(
        words, word_counts, excerpts, benchmark, rule
    ).items():
        scores, passages = zip(*hits)
        item_id, *fields = benchmark.item(item)
        match_counts = [
            _count_matched_words(field, passages, rule.term_words) for field in fields
        ]
        overlaps = [
            count / len(field) if field else None
            for count, field in zip(match_counts, fields)
        ]
        meets_overlap = [
            overlap >= rule.min_overlap for overlap in overlaps if overlap is not None
        ]
        if (
            (doc, item) in excerpts
            or all(meets_overlap)
            or any(meets_overlap)
            and sum(match_counts) >= rule.min_words
        ):
            leaks.append((rows["id"][doc].as_py(), item_id, max(scores), *overlaps))
    return [[leak[column] for leak in leaks] for column in range(5)]


def _retrieve_candidates(
    words: np.ndarray,
    word_counts: np.ndarray,
    excerpts: dict,
    benchmark: _BenchmarkIndex,
    rule: LeakCriteria,
) -> dict[tuple[int, int], list]:
    """Query the index with each passage and return (score, passage words) hits grouped by (document, item)."""
    index = benchmark.index
    terms, term_counts = hash_ngrams(words, word_counts, rule.term_words)
    term_ids = index.numbers_of(terms.view(np.int64))
    indexed_positions = np.flatnonzero(term_ids >= 0)
    term_ids = term_ids[indexed_positions]

    doc_indices, starts, lengths = cut(
        term_counts, 2 * TERMS_PER_CHUNK, TERMS_PER_CHUNK
    )
    query_starts = np.searchsorted(indexed_positions, starts)
    query_stops = np.searchsorted(indexed_positions, starts + lengths)
    word_starts = (
        starts
        + (lengths_to_offsets(word_counts) - lengths_to_offsets(term_counts))[
            doc_indices
        ]
    )
    # Vectorise WAND's first step across all passages: queries without a pivot are pruned before reading any postings.
    cumulative_bounds = np.concatenate([[0], np.cumsum(index.term_maxima[term_ids])])
    has_pivot = (
        cumulative_bounds[query_stops] - cumulative_bounds[query_starts]
        >= rule.min_bm25 - 1e-6
    )

    searches = [(query, rule.min_bm25, ()) for query in np.flatnonzero(has_pivot)]
    # Each excerpt n-gram starts in one or two passages. Query those against the item's chunks with no threshold.
    word_stops = word_starts + lengths
    for (_, item), ngram_starts in excerpts.items():
        passage_indices = np.union1d(
            word_stops.searchsorted(ngram_starts, "right"),
            word_starts.searchsorted(ngram_starts, "right") - 1,
        )
        searches += [
            (query, 0, benchmark.item_of_entry.searchsorted([item, item + 1]))
            for query in passage_indices
        ]

    hits = defaultdict(list)
    for query, threshold, entry_range in searches:
        for entry, score in index.retrieve(
            set(term_ids[query_starts[query] : query_stops[query]].tolist()),
            threshold,
            *entry_range,
        ):
            passage = words[word_starts[query] :][
                : lengths[query] + rule.term_words - 1
            ]
            hits[doc_indices[query], benchmark.item_of_entry[entry]].append(
                (score, passage.view(np.int64).tolist())
            )
    return hits


def _count_matched_words(
    words: list[int], passages: tuple[list[int], ...], ngram_size: int
) -> int:
    """Count the words covered by n-grams shared with a passage. Inputs shorter than one n-gram must match in full."""

    def iter_ngrams(sequence: list[int]) -> zip:
        return zip(
            *(sequence[offset:] for offset in range(min(ngram_size, len(words))))
        )

    passage_ngrams = {ngram for passage in passages for ngram in iter_ngrams(passage)}
    return len(
        {
            start + n
            for start, ngram in enumerate(iter_ngrams(words))
            if ngram in passage_ngrams
            for n in range(len(ngram))
        }
    )
