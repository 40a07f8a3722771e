"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, byte n-grams and a lexicon class. Learned transition scores use neighbouring
words to resolve ambiguous ones while still detecting real language switches. Labels are only available per
document, so code-switched training sequences are synthesised by splicing word spans from different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    cut,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    sums,
    to_list_array,
)
from riskframe.llm.crf import compute_expectations, compute_marginals
from riskframe.llm.examples import uniform_hash
from riskframe.llm.frames import (
    SLICE_BYTES,
    Columns,
    add_text_annotations,
    text_or_empty,
    make_temp_column_name,
)
from riskframe.llm.words import hash_bytes, is_letter, lower_case, split_words
from riskframe.runtime import collect_bounded

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Size limits for the training sample, split evenly across languages.
SAMPLE_DOCS = 4_000
SAMPLE_BYTES = 8 * 2**20

SLOT_BITS = 18
NGRAM_BYTES = (1, 2, 3)
AFFIX_BYTES = (2, 3, 4)
# Minimum number of occurrences for a word to be included in the lexicon.
MIN_LEXICON_COUNT = 3

# Longer words are split into chunks during training to bound the cost of a step.
TRAINING_WORD_BYTES = 64
# Small samples are trained for multiple epochs to reach this many steps.
MIN_STEPS_PER_LANGUAGE = 30
CHAINS_PER_STEP = 64
CHAIN_WORDS = 32
SWITCH_CHANCE = 0.04
LEARNING_RATE = 0.1

_LABELS = "lang_pred string, score double, segments array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has shape (hashed features, languages); ``lexicon`` maps word hashes to classes."""

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train a model on whole documents, sampled by id hash.

    The sample has at most ``sample_docs`` documents, and sampling for each language stops at the document that
    exhausts its share of ``sample_bytes``. Training covers every sampled word, so larger samples take more steps.
    Rows with a null language or no letters are skipped, and duplicates count once. Empty input produces a model
    with no languages.
    """
    sample = _collect_training_sample(
        docs, id_column, text_column, language_column, sample_docs, sample_bytes
    )
    languages, labels = np.unique(sample["language"].to_numpy(), return_inverse=True)
    words = split_words(lower_case(sample["text"].combine_chunks()), is_letter)
    word_indices, chunk_offsets, lengths = cut(words.lengths, TRAINING_WORD_BYTES)
    starts = (
        words.starts[word_indices]
        + chunk_offsets
        - lengths_to_offsets(words.lengths)[word_indices]
    )
    hashes = hash_bytes(words.data, starts, lengths)
    labels = labels.repeat(words.counts)[word_indices]
    word_counts = np.bincount(labels, minlength=len(languages))

    shape = (len(languages), len(languages))
    weights = np.zeros((2**SLOT_BITS, len(languages)), np.float32)
    model = LanguageModel(
        languages.tolist(),
        _build_lexicon(hashes, labels, word_counts),
        weights,
        np.zeros(shape),
    )
    # Initialise the transitions from the known switch probability to speed up convergence.
    np.fill_diagonal(
        model.transitions, np.log(1 + len(languages) * (1 / SWITCH_CHANCE - 1))
    )

    accumulators = np.full_like(weights, 0.1), np.ones(shape)
    for batch in _generate_training_batches(word_counts, np.random.default_rng(0)):
        features = _Features(
            words.data, starts[batch], lengths[batch], hashes[batch], model.lexicon
        )
        _apply_adagrad_step(model, features, labels[batch], *accumulators)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` and ``segments`` columns.

    ``lang_pred`` is the language with the highest expected fraction of words, and ``score`` is that fraction.
    Words are runs of letters. A segment is a word span from ``start`` to ``stop`` (exclusive) with the same most
    likely language. Ties are broken alphabetically.

    All rows are returned, including duplicates. If the text is null or has no letters, or the model has no
    languages, the result is ``und``, score 0 and no segments. Other columns are preserved unless their names
    collide with the output columns.
    """
    # Intermediate arrays have one column per language, so shrink the slices as the language count grows.
    slice_bytes = 2 * SLICE_BYTES // max(len(model.languages), 4)
    return add_text_annotations(
        docs,
        text_column,
        lambda texts: _predict_batch(texts, model),
        _LABELS,
        slice_bytes,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    row_column = make_temp_column_name()
    packed = docs.select(
        F.struct("*").alias(row_column), text_or_empty(text_column).alias("text")
    )
    is_allowed = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return (
        identify_languages(packed, model)
        .where(is_allowed & (F.col("score") >= min_score))
        .select(f"{row_column}.*")
    )


def _collect_training_sample(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    language_column: str,
    sample_docs: int,
    sample_bytes: int,
) -> pa.Table:
    """Collect a stratified sample of ``language`` and ``text``, sorted by language.

    Rows are downsampled before they are shuffled by language.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("language"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
        uniform_hash(id_column).alias("draw"),
    ).where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    stats_df = labelled.groupBy("language").agg(F.count("*"), F.min("draw"))
    stats = collect_bounded(
        stats_df,
        sample_docs,
        "languages, which is more than the sample may have documents",
    )
    doc_quota, byte_quota = (
        limit // max(len(stats), 1) for limit in (sample_docs, sample_bytes)
    )

    thresholds = F.map_from_arrays(
        F.lit([language for language, _, _ in stats]).cast("array<string>"),
        F.lit([min_draw + doc_quota / count for _, count, min_draw in stats]).cast(
            "array<double>"
        ),
    )
    downsampled = labelled.where(F.col("draw") <= thresholds[F.col("language")])
    preceding_rows = (
        Window.partitionBy("language")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = F.coalesce(
        F.sum(F.octet_length("text")).over(preceding_rows), F.lit(0)
    )
    sample = (
        downsampled.groupBy("language", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "fits",
            (F.count("*").over(preceding_rows) < doc_quota)
            & (preceding_bytes <= byte_quota),
        )
        .where("fits")
    )
    return sample.toArrow().sort_by(
        [(name, "ascending") for name in ("language", "draw", "text")]
    )


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, word_counts: np.ndarray
) -> pd.Series:
    stats = (
        pd.DataFrame({"word": hashes, "label": labels})
        .value_counts(sort=False)
        .reset_index()
    )
    stats["rate"] = stats["count"] / word_counts[stats["label"]]
    totals = stats.groupby("word")[["count", "rate"]].transform("sum")
    # A word's class encodes its dominant language and that language's share, bucketed into quarters.
    stats["class"] = 5 * stats["label"] + (4 * stats["rate"] / totals["rate"]).astype(
        int
    )
    ranked = stats[totals["count"] >= MIN_LEXICON_COUNT].sort_values(
        ["rate", "label"], ascending=False
    )
    return ranked.drop_duplicates("word").set_index("word")["class"]


def _generate_training_batches(
    word_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield batches of word indices, built from spans of random languages, until every word has been sampled.

    Each language is read in shuffled chunks of consecutive words and wraps around when exhausted, which keeps
    the classes balanced.
    """
    chunk_labels, starts, lengths = cut(word_counts, CHAIN_WORDS)
    chunk_order = np.lexsort((rng.random(len(chunk_labels)), chunk_labels))
    word_order = concat_ranges(starts[chunk_order], lengths[chunk_order])

    steps, consumed = 0, np.zeros_like(word_counts)
    while (
        steps < MIN_STEPS_PER_LANGUAGE * len(word_counts)
        or (consumed < word_counts).any()
    ):
        is_span_start = rng.random(CHAINS_PER_STEP * CHAIN_WORDS) < SWITCH_CHANCE
        is_span_start[::CHAIN_WORDS] = True
        span_lengths = np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
        labels = rng.integers(len(word_counts), size=len(span_lengths)).repeat(
            span_lengths
        )
        batch_counts = np.bincount(labels, minlength=len(word_counts))
        positions = np.empty_like(labels)
        positions[np.argsort(labels, kind="stable")] = concat_ranges(
            consumed, batch_counts
        )
        yield word_order[
            lengths_to_offsets(word_counts)[labels] + positions % word_counts[labels]
        ]
        steps = steps + 1
        consumed = consumed + batch_counts


class _Features:
    """Hashed feature indices for a word batch. ``of_bytes`` has one column per byte, ``of_words`` one per word."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray,
        lexicon: pd.Series,
    ):
        self.lengths = lengths
        self.scales = (lengths**-0.5).astype(np.float32)[:, None]
        data = data[concat_ranges(starts, lengths)]
        stops = np.cumsum(lengths)

        ngram, is_word_start, ngrams = (
            np.zeros(len(data), np.uint64),
            mark_run_starts(get_parent_indices(lengths)),
            [],
        )
        for size in range(1, max(NGRAM_BYTES) + 1):
            ngram = np.where(is_word_start, 0, np.roll(ngram, 1)) << 8 | data
            ngrams += [ngram] * (size in NGRAM_BYTES)

        word_features = [
            lexicon.reindex(hashes, fill_value=-1).to_numpy().astype(np.uint64)
        ]
        for size in (np.minimum(lengths, size) for size in AFFIX_BYTES):
            word_features += [
                hash_bytes(data, stops - lengths, size),
                hash_bytes(data, stops - size, size),
            ]
        indices = [
            (mix64(key << 4 | kind) >> 64 - SLOT_BITS).view(np.int64)
            for kind, key in enumerate(ngrams + word_features)
        ]
        self.of_bytes = np.stack(indices[: len(ngrams)])
        self.of_words = np.stack(indices[len(ngrams) :])

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and language, downweighting the many overlapping n-grams of long words."""
        ngram_scores = sums(
            weights.take(self.of_bytes, axis=0).sum(axis=0), self.lengths
        )
        return self.scales * ngram_scores + weights.take(self.of_words, axis=0).sum(
            axis=0
        )

    def gradient(self, emission_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate emission gradients and return the indices and gradients of the affected weight rows."""
        ngram_grads = np.tile(
            (self.scales * emission_grads).repeat(self.lengths, axis=0),
            (len(self.of_bytes), 1),
        )
        feature_grads = np.concatenate(
            [ngram_grads, np.tile(emission_grads, (len(self.of_words), 1))]
        )
        codes, rows = pd.factorize(
            np.concatenate([self.of_bytes.ravel(), self.of_words.ravel()])
        )
        return rows, np.column_stack(
            [np.bincount(codes, column) for column in feature_grads.T]
        )


def _apply_adagrad_step(
    model: LanguageModel,
    features: _Features,
    labels: np.ndarray,
    weight_acc: np.ndarray,
    transition_acc: np.ndarray,
) -> None:
    """Apply one in-place AdaGrad step to the negative log-likelihood. The accumulators sum the squared gradients."""
    lengths = np.full(CHAINS_PER_STEP, CHAIN_WORDS)
    emission_grads, transition_grads = compute_expectations(
        features.emissions(model.weights), lengths, model.transitions
    )
    emission_grads[np.arange(len(labels)), labels] -= 1
    chains = labels.reshape(-1, CHAIN_WORDS)
    np.subtract.at(transition_grads, (chains[:, :-1], chains[:, 1:]), 1)

    for params, accumulator, (rows, gradient) in (
        (model.weights, weight_acc, features.gradient(emission_grads)),
        (model.transitions, transition_acc, (slice(None), transition_grads)),
    ):
        accumulator[rows] += gradient**2
        params[rows] -= LEARNING_RATE * gradient / np.sqrt(accumulator[rows])


def _predict_batch(texts: pa.Array, model: LanguageModel) -> Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    words = split_words(
        lower_case(pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")),
        is_letter,
    )
    codes, hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(hashes), int)
    unique_indices[codes] = np.arange(len(codes))
    features = _Features(
        words.data,
        words.starts[unique_indices],
        words.lengths[unique_indices],
        hashes,
        model.lexicon,
    )
    marginals = compute_marginals(
        features.emissions(model.weights).take(codes, axis=0),
        words.counts,
        model.transitions,
    )

    names = pa.array([*model.languages, UNDETERMINED])
    doc_scores = sums(marginals, words.counts) / np.maximum(words.counts, 1)[:, None]
    predictions = names.take(
        np.where(words.counts > 0, doc_scores.argmax(axis=1), len(model.languages))
    )

    labels = marginals.argmax(axis=1)
    doc_indices = get_parent_indices(words.counts)
    segment_offsets = np.flatnonzero(mark_run_starts(doc_indices, labels))
    starts = (
        segment_offsets - lengths_to_offsets(words.counts)[doc_indices[segment_offsets]]
    )
    fields = [
        starts,
        starts + np.diff(segment_offsets, append=len(labels)),
        names.take(labels[segment_offsets]),
    ]
    segments = pa.StructArray.from_arrays(fields, ["start", "stop", "lang"])
    segment_counts = np.bincount(doc_indices[segment_offsets], minlength=len(texts))
    return (
        predictions,
        doc_scores.max(axis=1).clip(0, 1),
        to_list_array(segments, segment_counts),
    )
